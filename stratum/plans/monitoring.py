"""Platform monitoring jobs: catalog snapshots, indexes, process log, scheduler
runs, data freshness and campaign responses.

The reporting clock is ``AS_OF`` (the landing zone's data runs through the
end of 2026); snapshot reports read the two newest catalog days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import pretty_size_sql
from ..operators import monitor
from ..sources.tables import read_table

AS_OF = "2027-01-01 00:00:00"
PREVIOUS_DAY = "2026-12-30"
CURRENT_DAY = "2026-12-31"
STATS_CUTOFF = "2026-09-01"


def row_count_delta(spark: SparkSession, table_dir: str) -> DataFrame:
    stats = read_table(spark, table_dir, "table_stats")
    return monitor.count_changes(monitor.monitored_counts(stats, PREVIOUS_DAY), monitor.monitored_counts(stats, CURRENT_DAY))


ROW_COUNT_DELTA_SQL = f"""
WITH k AS (SELECT DISTINCT snapshot_date, db_name, schema_name, table_name, live_rows FROM table_stats
           WHERE schema_name NOT IN ('dataset', 'public', 'stage', 'store', 'work') AND NOT starts_with(table_name, 'mon')),
p AS (SELECT * FROM k WHERE snapshot_date = DATE '{PREVIOUS_DAY}'),
c AS (SELECT * FROM k WHERE snapshot_date = DATE '{CURRENT_DAY}')
SELECT coalesce(p.db_name, c.db_name) AS db_name, coalesce(p.schema_name, c.schema_name) AS schema_name,
       coalesce(p.table_name, c.table_name) AS table_name, p.live_rows AS rows_previous, c.live_rows AS rows_current,
       c.live_rows - p.live_rows AS delta
FROM p FULL JOIN c ON p.db_name = c.db_name AND p.schema_name = c.schema_name AND p.table_name = c.table_name
"""


def table_growth_history(spark: SparkSession, table_dir: str) -> DataFrame:
    return monitor.table_growth_history(read_table(spark, table_dir, "table_stats"))


TABLE_GROWTH_HISTORY_SQL = """
WITH k AS (SELECT DISTINCT snapshot_date, db_name, schema_name, table_name, live_rows, data_bytes FROM table_stats)
SELECT snapshot_date, db_name, schema_name, table_name, live_rows,
       live_rows - lag(live_rows) OVER w AS rows_change, data_bytes, data_bytes - lag(data_bytes) OVER w AS bytes_change,
       (snapshot_date - lag(snapshot_date) OVER w)::INTEGER AS days_since_previous
FROM k WINDOW w AS (PARTITION BY db_name, schema_name, table_name ORDER BY snapshot_date)
"""


def largest_tables(spark: SparkSession, table_dir: str) -> DataFrame:
    return monitor.largest_tables(read_table(spark, table_dir, "table_stats"), CURRENT_DAY)


LARGEST_TABLES_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM table_stats WHERE snapshot_date = DATE '{CURRENT_DAY}')
SELECT (row_number() OVER (ORDER BY total_bytes DESC, db_name, schema_name, table_name))::INTEGER AS rank,
       db_name, schema_name, table_name, total_bytes, {pretty_size_sql('data_bytes')} AS table_size,
       {pretty_size_sql('total_bytes - data_bytes')} AS index_size, {pretty_size_sql('total_bytes')} AS total_size, live_rows
FROM s
"""


def cold_tables(spark: SparkSession, table_dir: str) -> DataFrame:
    return monitor.cold_tables(read_table(spark, table_dir, "table_stats"), CURRENT_DAY, STATS_CUTOFF)


COLD_TABLES_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM table_stats WHERE snapshot_date = DATE '{CURRENT_DAY}'),
c AS (SELECT db_name, schema_name, table_name, total_bytes, {pretty_size_sql('total_bytes')} AS total_size, live_rows,
             n_inserts + n_updates + n_deletes AS operations,
             greatest(last_analyzed, last_autoanalyzed) AS last_stat_upd,
             CASE WHEN n_inserts + n_updates + n_deletes = 0 THEN 0.0
                  WHEN live_rows = 0 THEN NULL
                  ELSE (n_inserts + n_updates + n_deletes)::DOUBLE / live_rows * 100 END AS use_coef
      FROM s)
SELECT * FROM c
WHERE (last_stat_upd IS NULL OR last_stat_upd::DATE <= DATE '{STATS_CUTOFF}') AND use_coef < 1
  AND total_bytes // {1024 ** 3} > 12
"""


def rarely_used_indexes(spark: SparkSession, table_dir: str) -> DataFrame:
    return monitor.rarely_used_indexes(read_table(spark, table_dir, "index_stats"),
                                       read_table(spark, table_dir, "table_stats"), CURRENT_DAY)


RARELY_USED_INDEXES_SQL = f"""
WITH s AS (SELECT DISTINCT db_name, schema_name, table_name, data_bytes, n_inserts + n_updates + n_deletes AS operations,
                  foreign_keys FROM table_stats WHERE snapshot_date = DATE '{CURRENT_DAY}'),
c AS (SELECT i.*, s.data_bytes AS table_bytes, s.operations
      FROM index_stats i LEFT JOIN s USING (db_name, schema_name, table_name)
      WHERE i.scans < 50 AND (NOT i.is_unique OR i.is_primary)
        AND NOT coalesce(list_bool_or(list_transform(s.foreign_keys, lambda fk: len(list_filter(fk, lambda x: NOT list_contains(i.cols, x))) = 0)), false)),
t AS (SELECT db_name, schema_name, table_name, count(*) AS col_lists, count(DISTINCT cols) AS distinct_col_lists FROM c GROUP BY ALL)
SELECT index_id, db_name, schema_name, table_name, index_name, scans, bytes, table_bytes, operations,
       distinct_col_lists::BIGINT AS distinct_col_lists, col_lists::BIGINT AS col_lists,
       coalesce(NOT is_primary AND (table_bytes = 0 OR operations = 0 OR distinct_col_lists <> col_lists), false) AS deletable
FROM c JOIN t USING (db_name, schema_name, table_name)
"""


def nullable_leading_indexes(spark: SparkSession, table_dir: str) -> DataFrame:
    return monitor.nullable_leading_indexes(read_table(spark, table_dir, "index_stats"),
                                            read_table(spark, table_dir, "table_stats"), CURRENT_DAY)


NULLABLE_LEADING_INDEXES_SQL = f"""
WITH s AS (SELECT DISTINCT db_name, schema_name, table_name, columns FROM table_stats WHERE snapshot_date = DATE '{CURRENT_DAY}'),
c AS (SELECT i.index_id, i.db_name, i.schema_name, i.table_name, i.index_name, i.bytes, unnest(s.columns) AS col, i.cols[1] AS lead
      FROM index_stats i JOIN s USING (db_name, schema_name, table_name) WHERE NOT i.is_unique AND NOT i.is_partial)
SELECT index_id, db_name, schema_name, table_name, index_name, col.name AS nullable_field, bytes
FROM c WHERE col.position = lead AND NOT col.not_null
"""


def overlapping_indexes(spark: SparkSession, table_dir: str) -> DataFrame:
    return monitor.overlapping_indexes(read_table(spark, table_dir, "index_stats"))


OVERLAPPING_INDEXES_SQL = """
WITH s AS (SELECT *, list_sort(list_distinct(cols)) AS cs FROM index_stats)
SELECT a.db_name, a.schema_name, a.table_name, a.index_id AS narrow_index_id, b.index_id AS wide_index_id,
       a.index_name AS narrow_index_name, b.index_name AS wide_index_name, a.bytes AS narrow_bytes, b.bytes AS wide_bytes
FROM s a JOIN s b ON a.db_name = b.db_name AND a.schema_name = b.schema_name AND a.table_name = b.table_name
                 AND a.index_id <> b.index_id
WHERE len(list_filter(a.cs, lambda x: NOT list_contains(b.cs, x))) = 0
  AND (len(a.cs) < len(b.cs) OR a.index_id < b.index_id)
"""


def duplicate_indexes(spark: SparkSession, table_dir: str) -> DataFrame:
    return monitor.duplicate_indexes(read_table(spark, table_dir, "index_stats"))


DUPLICATE_INDEXES_SQL = """
SELECT db_name, schema_name, table_name, cols, count(*)::BIGINT AS n_indexes, sum(bytes)::BIGINT AS group_bytes,
       string_agg('idx=' || index_name || ', size=' || bytes::VARCHAR, '; ' ORDER BY index_name, bytes) AS duplicated_indexes
FROM index_stats GROUP BY db_name, schema_name, table_name, opclasses, cols, collations HAVING count(*) > 1
"""


def run_anomalies(spark: SparkSession, table_dir: str) -> DataFrame:
    return monitor.run_anomalies(read_table(spark, table_dir, "process_log"), AS_OF)


RUN_ANOMALIES_SQL = f"""
WITH l AS (SELECT *, regexp_replace(name_pr, '(_start|_end)$', '') AS proc FROM process_log),
p AS (SELECT *, lead(id) OVER w AS next_id, lead(name_pr) OVER w AS next_name, lead(created_at) OVER w AS next_at,
             max(created_at) OVER () AS latest
      FROM l WINDOW w AS (PARTITION BY proc ORDER BY id)),
x AS (SELECT id, name_pr, status, created_at,
        CASE WHEN created_at = latest AND created_at < TIMESTAMP '{AS_OF}' - INTERVAL 1 HOUR THEN '{monitor.RUNNING_OVER_HOUR}'
             WHEN next_id IS NULL OR ends_with(next_name, 'start') THEN '{monitor.NOT_FINISHED}'
             WHEN ends_with(next_name, 'end') AND next_at > created_at + INTERVAL 1 HOUR THEN '{monitor.RAN_OVER_HOUR}' END AS error
      FROM p WHERE ends_with(name_pr, 'start'))
SELECT * FROM x WHERE error IS NOT NULL AND created_at::DATE > (TIMESTAMP '{AS_OF}' - INTERVAL 30 DAY)::DATE
"""


def mart_status(spark: SparkSession, table_dir: str) -> DataFrame:
    return monitor.mart_status(read_table(spark, table_dir, "task_runs"), read_table(spark, table_dir, "tasks"),
                               read_table(spark, table_dir, "mart_deps"), AS_OF)


_TASK_TABLE_SQL = "CASE WHEN instr(task_name, '__') > 0 THEN substr(task_name, instr(task_name, '__') + 2) END"

MART_STATUS_SQL = f"""
WITH t AS (SELECT task_id, task_name, {_TASK_TABLE_SQL} AS source_table FROM tasks),
r AS (SELECT r.*, t.task_name, t.source_table,
             row_number() OVER (PARTITION BY t.source_table ORDER BY coalesce(r.queued_at, r.started_at) DESC, r.run_id DESC) AS rn
      FROM task_runs r JOIN t USING (task_id)
      WHERE t.source_table IS NOT NULL AND r.started_at >= (TIMESTAMP '{AS_OF}'::DATE - 1)::TIMESTAMP),
e AS (SELECT DISTINCT mart, source_table FROM mart_deps)
SELECT e.mart, e.source_table, r.run_id, r.task_name, r.status_cd, r.started_at, r.ended_at,
       CASE WHEN r.status_cd IS NULL THEN 'To Day Not Queued' WHEN r.status_cd IN ('RUNNING', 'SUCCESSFUL') THEN r.status_cd
            ELSE r.status_cd || ' TO DAY' END AS status_label
FROM e LEFT JOIN r ON r.source_table = e.source_table AND r.rn = 1
"""


def mart_blockers(spark: SparkSession, table_dir: str) -> DataFrame:
    """What every mart still waits for today, followed through the marts that feed it."""
    return monitor.mart_blockers(read_table(spark, table_dir, "task_runs"), read_table(spark, table_dir, "tasks"),
                                 read_table(spark, table_dir, "mart_deps"), AS_OF)


MART_BLOCKERS_SQL = f"""
WITH RECURSIVE e AS (SELECT DISTINCT mart, source_table FROM mart_deps),
n AS (SELECT mart, source_table, 1 AS hops FROM e
      UNION SELECT n.mart, e.source_table, n.hops + 1 FROM n JOIN e ON e.mart = n.source_table
            WHERE n.hops <= (SELECT count(DISTINCT mart) FROM mart_deps)),
d AS (SELECT mart, source_table, min(hops)::INTEGER AS hops FROM n
      WHERE source_table NOT IN (SELECT mart FROM mart_deps) GROUP BY mart, source_table),
s AS ({MART_STATUS_SQL})
SELECT d.mart, d.source_table, d.hops, s.status_label, s.run_id, s.started_at
FROM d JOIN (SELECT DISTINCT ON (source_table) * FROM s) s USING (source_table) WHERE s.status_label <> 'SUCCESSFUL'
"""


def mart_forecast(spark: SparkSession, table_dir: str) -> DataFrame:
    return monitor.mart_forecast(read_table(spark, table_dir, "task_runs"), read_table(spark, table_dir, "tasks"),
                                 read_table(spark, table_dir, "mart_deps"), AS_OF)


MART_FORECAST_SQL = f"""
WITH t AS (SELECT task_id, task_name, task_desc, {_TASK_TABLE_SQL} AS tbl FROM tasks),
m AS (SELECT DISTINCT mart, source_table FROM mart_deps),
w4 AS (SELECT * FROM task_runs WHERE started_at >= (TIMESTAMP '{AS_OF}'::DATE - 4)::TIMESTAMP),
rec AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY task_id ORDER BY coalesce(queued_at, started_at) DESC, run_id DESC) rn FROM w4) WHERE rn = 1),
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY task_id ORDER BY coalesce(queued_at, started_at) DESC, run_id DESC) rn
                       FROM task_runs WHERE started_at >= (TIMESTAMP '{AS_OF}'::DATE - 1)::TIMESTAMP) WHERE rn = 1),
av AS (SELECT task_id, avg(epoch(started_at) - epoch(queued_at)) AS avg_wait_s, avg(epoch(ended_at) - epoch(started_at)) AS avg_runtime_s
       FROM w4 WHERE status_cd = 'SUCCESSFUL' GROUP BY task_id),
j AS (SELECT m.mart, t.task_id, t.task_name, t.task_desc,
        coalesce(c.status_cd, r.status_cd) AS status_cd, coalesce(c.queued_at, r.queued_at) AS queued_at,
        CASE WHEN c.started_at IS NULL AND c.ended_at IS NULL THEN r.started_at ELSE c.started_at END AS started_at,
        CASE WHEN c.started_at IS NULL AND c.ended_at IS NULL THEN r.ended_at ELSE c.ended_at END AS ended_at,
        coalesce(c.error_desc, r.error_desc) AS error_desc, av.avg_wait_s, av.avg_runtime_s
      FROM t JOIN m ON m.source_table = t.tbl JOIN rec r ON r.task_id = t.task_id
      LEFT JOIN cur c ON c.task_id = t.task_id LEFT JOIN av ON av.task_id = t.task_id)
SELECT *, make_timestamp(round(epoch_us(queued_at) + avg_wait_s * 1e6)::BIGINT) AS predicted_start,
       make_timestamp(round(epoch_us(started_at) + avg_runtime_s * 1e6)::BIGINT) AS predicted_end,
       status_cd IS NULL AND queued_at IS NULL AS not_queued
FROM j
"""


def task_run_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    return monitor.task_run_summary(read_table(spark, table_dir, "task_runs"), read_table(spark, table_dir, "tasks"))


TASK_RUN_SUMMARY_SQL = """
SELECT r.task_id, t.task_name, count(*)::BIGINT AS runs, count(*) FILTER (WHERE status_cd = 'SUCCESSFUL')::BIGINT AS successful,
       count(*) FILTER (WHERE status_cd = 'FAILED')::BIGINT AS failed, max(ended_at) AS last_ended_at,
       avg(epoch(ended_at) - epoch(started_at)) FILTER (WHERE status_cd = 'SUCCESSFUL') AS avg_runtime_s
FROM task_runs r JOIN tasks t USING (task_id)
GROUP BY r.task_id, t.task_name HAVING count(*) FILTER (WHERE status_cd = 'FAILED') > 0
"""


def freshness_sources(spark: SparkSession, table_dir: str):
    """The watched tables and their (created, updated, business) time columns."""
    return [
        ("process_log", read_table(spark, table_dir, "process_log"), "created_at", "created_at", None),
        ("task_runs", read_table(spark, table_dir, "task_runs"), "queued_at", "ended_at", "started_at"),
        ("communications", read_table(spark, table_dir, "communications"), "created_at", "created_at", "created_at"),
        ("responses", read_table(spark, table_dir, "responses"), "created_at", "created_at", "created_at"),
    ]


def table_freshness(spark: SparkSession, table_dir: str) -> DataFrame:
    return monitor.freshness(freshness_sources(spark, table_dir), AS_OF)


TABLE_FRESHNESS_SQL = f"""
WITH u AS (
  SELECT 'process_log' AS name_of_table, max(created_at) AS created_on, max(created_at) AS updated_on, NULL::TIMESTAMP AS max_business_time FROM process_log
  UNION ALL SELECT 'task_runs', max(queued_at), max(ended_at), max(started_at) FROM task_runs
  UNION ALL SELECT 'communications', max(created_at), max(created_at), max(created_at) FROM communications
  UNION ALL SELECT 'responses', max(created_at), max(created_at), max(created_at) FROM responses)
SELECT *, CASE WHEN max_business_time IS NOT NULL
               THEN 't-' || floor((epoch_us(TIMESTAMP '{AS_OF}') - epoch_us(max_business_time)) / 86400000000)::BIGINT::VARCHAR END AS lag_label
FROM u
"""


def campaign_response(spark: SparkSession, table_dir: str) -> DataFrame:
    return monitor.campaign_response(read_table(spark, table_dir, "communications"),
                                     read_table(spark, table_dir, "responses"), AS_OF, 7)


CAMPAIGN_RESPONSE_SQL = f"""
WITH m AS (SELECT * FROM communications WHERE created_at > TIMESTAMP '{AS_OF}' - INTERVAL 7 DAY),
r AS (SELECT task_id, count(*) AS n FROM responses GROUP BY task_id)
SELECT campaign_cd, created_at::DATE AS send_day, channel, count(*)::BIGINT AS communication_amount,
       coalesce(sum(r.n), 0)::BIGINT AS response_amount
FROM m LEFT JOIN r USING (task_id) GROUP BY ALL
"""


def series_over_time(spark: SparkSession, table_dir: str) -> DataFrame:
    from ..operators.profile import series_over_time as sot
    return sot(read_table(spark, table_dir, "communications"), "channel", "created_at")


SERIES_OVER_TIME_SQL = """
SELECT channel, created_at::DATE AS day, count(*)::BIGINT AS n,
       (sum(count(*)) OVER (PARTITION BY channel ORDER BY created_at::DATE))::BIGINT AS cumulative
FROM communications GROUP BY channel, created_at::DATE
"""


def count_distinct_per_group(spark: SparkSession, table_dir: str) -> DataFrame:
    from ..operators.profile import count_distinct_per_group as cd
    df = read_table(spark, table_dir, "communications")
    return cd(df, "campaign_cd", {"distinct_channels": F.col("channel"), "distinct_days": F.to_date("created_at")}, "messages")


COUNT_DISTINCT_PER_GROUP_SQL = """
SELECT campaign_cd, count(*)::BIGINT AS messages, count(DISTINCT channel)::BIGINT AS distinct_channels,
       count(DISTINCT created_at::DATE)::BIGINT AS distinct_days
FROM communications GROUP BY campaign_cd
"""


# --- audit runs: each report written between a start and an end event

def _now():
    import datetime as dt
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _framed(spark: SparkSession, log: str, name: str, report: DataFrame, target: str) -> None:
    from ..sources import sinks
    sinks.log_event(spark, log, name, "start", _now())
    sinks.refresh(report, target)
    sinks.log_event(spark, log, name, "end", _now())


def index_reports(spark: SparkSession, table_dir: str) -> dict[str, DataFrame]:
    return {"rarely_used_indexes": rarely_used_indexes(spark, table_dir),
            "nullable_leading_indexes": nullable_leading_indexes(spark, table_dir),
            "overlapping_indexes": overlapping_indexes(spark, table_dir),
            "duplicate_indexes": duplicate_indexes(spark, table_dir)}


def daily_reports(spark: SparkSession, table_dir: str) -> dict[str, DataFrame]:
    return {"row_count_delta": row_count_delta(spark, table_dir),
            "table_freshness": table_freshness(spark, table_dir),
            "run_anomalies": run_anomalies(spark, table_dir),
            "largest_tables": largest_tables(spark, table_dir),
            "campaign_response": campaign_response(spark, table_dir)}


def run_index_audit(spark: SparkSession, table_dir: str, out_dir: str, log: str) -> None:
    """The monthly index audit: four reports, each replaced between its own start and end events."""
    import os
    for name, report in index_reports(spark, table_dir).items():
        _framed(spark, log, f"mm_{name}", report, os.path.join(out_dir, name))


def changes_since_baseline(spark: SparkSession, table_dir: str, baseline: str, day: str = CURRENT_DAY) -> DataFrame:
    """Row-count changes up to ``day`` since the counts that the last run before it kept in ``baseline``.

    While no earlier run has kept any, the newest earlier snapshot takes their place.
    """
    from ..sources import sinks
    stats = read_table(spark, table_dir, "table_stats")
    current = monitor.monitored_counts(stats, day)
    if sinks.exists(spark, baseline):
        kept = spark.read.parquet(baseline).where(F.col("day") < int(day.replace("-", "")))
        last = kept.agg(F.max("day")).first()[0]
        if last is not None:
            return monitor.count_changes(kept.where(F.col("day") == last).drop("day"), current)
    last = stats.where(F.col("snapshot_date") < F.lit(day).cast("date")).agg(F.max("snapshot_date").cast("string")).first()[0]
    return monitor.count_changes(monitor.monitored_counts(stats, last or day).where(F.lit(last is not None)), current)


def run_daily_monitoring(spark: SparkSession, table_dir: str, out_dir: str, log: str, day: str = CURRENT_DAY) -> None:
    """The daily run: row deltas, freshness, anomalies, sizes, campaigns.

    The day's row counts are kept as the next run's baseline, each day in its own
    partition, so a repeated run compares with the same earlier day again.
    """
    import os
    from ..sources import sinks
    baseline = os.path.join(out_dir, "row_count_baseline")
    reports = daily_reports(spark, table_dir) | {"row_count_delta": changes_since_baseline(spark, table_dir, baseline, day)}
    for name, report in reports.items():
        _framed(spark, log, f"dm_{name}", report, os.path.join(out_dir, name))
    counts = monitor.monitored_counts(read_table(spark, table_dir, "table_stats"), day)
    sinks.put_part(counts, baseline, "day", int(day.replace("-", "")))


def _summary(reports: dict[str, DataFrame]) -> DataFrame:
    parts = [df.agg(F.lit(name).alias("report"), F.count(F.lit(1)).alias("rows")) for name, df in reports.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def index_monitoring(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rows in each report of the monthly index audit (the reports themselves via run_index_audit)."""
    return _summary(index_reports(spark, table_dir))


def daily_monitoring(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rows in each report of the daily monitoring run (written by run_daily_monitoring)."""
    return _summary(daily_reports(spark, table_dir))


def stale_sessions(spark: SparkSession, table_dir: str, tool_prefix: str = "SqlDesk", insert_prefix: str = "insert into dataset.") -> DataFrame:
    """Idle desktop-tool sessions and long or night-time bulk inserts among the open database sessions."""
    return monitor.stale_sessions(read_table(spark, table_dir, "sessions"), AS_OF, tool_prefix, insert_prefix)


STALE_SESSIONS_SQL = f"""
WITH s AS (SELECT *, date_diff('microsecond', query_start, TIMESTAMP '{AS_OF}') / 3.6e9 AS elapsed_hours,
           lower(state) = 'active' AND lower(ltrim(query)) LIKE 'insert into dataset.%' AS inserts FROM sessions),
r AS (SELECT pid, user_name, db_name, application, state, query, query_start, elapsed_hours,
      CASE WHEN lower(state) = 'idle' AND lower(ltrim(application)) LIKE 'sqldesk%' AND elapsed_hours >= 48 THEN 'idle tool session'
           WHEN inserts AND elapsed_hours >= 3 THEN 'long bulk insert'
           WHEN inserts AND hour(query_start) BETWEEN 0 AND 5 THEN 'night-time bulk insert' END AS reason FROM s)
SELECT * FROM r WHERE reason IS NOT NULL
"""
