"""Monitoring reports for a data platform: catalog snapshots, indexes, process
logs, scheduler runs and campaign traffic.

All reports are relational plans over plain tables and take the reporting
time ``as_of`` as an argument, so a rerun for a past day gives that day's
report.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import pretty_size
from . import order_stats
from .clean import with_stats
from .graph import shortest_paths
from .sequence import latest_per_key, next_row

TABLE_KEYS = ["db_name", "schema_name", "table_name"]

# Labels written by the run anomaly report, in Russian as the report's
# readers expect them: process did not finish, process ran over an hour,
# process is still running after an hour.
NOT_FINISHED = "процесс не завершился"
RAN_OVER_HOUR = "процесс длился больше часа"
RUNNING_OVER_HOUR = "процесс длится больше часа"

# Schemas left out of the row-count comparison, and the prefix of the
# monitoring helper tables that are left out too.
EXCLUDED_SCHEMAS = ["dataset", "public", "stage", "store", "work"]
HELPER_PREFIX = "mon"


def ts(value: str | dt.datetime):
    """A timestamp literal without a zone."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value).cast("timestamp_ntz")


def rank_desc(df: DataFrame, value: str, tiebreak: Sequence[str], name: str = "rank") -> DataFrame:
    """1-based rank by ``value`` descending, ties broken by ``tiebreak`` ascending.

    The rank is the number of rows with a larger value (from the bucketed
    order statistics) plus the position among equal values, so only rows
    sharing one value are ever sorted together.
    """
    neg = df.withColumn("_neg", -F.col(value).cast("double"))
    runs = order_stats.value_runs(neg, "_neg").select(F.col("value").alias("_neg"), "start")
    w = Window.partitionBy("_neg").orderBy(*tiebreak)
    return neg.join(runs, "_neg").withColumn(name, (F.col("start") + F.row_number().over(w)).cast("int")) \
        .drop("_neg", "start")


# --- catalog snapshots

def monitored_counts(stats: DataFrame, day: str, excluded_schemas: Sequence[str] = EXCLUDED_SCHEMAS,
                     helper_prefix: str = HELPER_PREFIX) -> DataFrame:
    """Live rows of each table on one snapshot date, without working schemas and helper tables."""
    kept = stats.where(~F.col("schema_name").isin(*excluded_schemas) & ~F.col("table_name").startswith(helper_prefix))
    return snapshot(kept, day).select(*TABLE_KEYS, "live_rows")


def count_changes(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Row counts of every table in either of two sets of counts, and the difference."""
    joined = previous.withColumnRenamed("live_rows", "rows_previous") \
        .join(current.withColumnRenamed("live_rows", "rows_current"), TABLE_KEYS, "full")
    return joined.select(*TABLE_KEYS, "rows_previous", "rows_current",
                         (F.col("rows_current") - F.col("rows_previous")).alias("delta"))


def table_growth_history(stats: DataFrame) -> DataFrame:
    """Live rows and data size per table and day with the change since the table's previous snapshot."""
    keys = ["snapshot_date"] + TABLE_KEYS
    rows = stats.select(*keys, "live_rows", "data_bytes").dropDuplicates(keys)
    w = Window.partitionBy(*TABLE_KEYS).orderBy("snapshot_date")
    return rows.select(
        "snapshot_date", *TABLE_KEYS, "live_rows",
        (F.col("live_rows") - F.lag("live_rows").over(w)).alias("rows_change"), "data_bytes",
        (F.col("data_bytes") - F.lag("data_bytes").over(w)).alias("bytes_change"),
        F.datediff("snapshot_date", F.lag("snapshot_date").over(w)).cast("int").alias("days_since_previous"))


def snapshot(stats: DataFrame, day: str) -> DataFrame:
    return stats.where(F.col("snapshot_date") == F.lit(day).cast("date")).dropDuplicates(["snapshot_date"] + TABLE_KEYS)


def largest_tables(stats: DataFrame, day: str) -> DataFrame:
    """Every table of one snapshot, largest total size first, with readable sizes."""
    snap = snapshot(stats, day)
    ranked = rank_desc(snap, "total_bytes", TABLE_KEYS)
    return ranked.select("rank", *TABLE_KEYS, "total_bytes", pretty_size("data_bytes").alias("table_size"),
                         pretty_size(F.col("total_bytes") - F.col("data_bytes")).alias("index_size"),
                         pretty_size("total_bytes").alias("total_size"), "live_rows")


def cold_tables(stats: DataFrame, day: str, cutoff: str, max_use: float = 1.0, min_gib: int = 13) -> DataFrame:
    """Large tables with stale or missing statistics and writes on under ``max_use`` percent of rows."""
    snap = snapshot(stats, day)
    ops = F.col("n_inserts") + F.col("n_updates") + F.col("n_deletes")
    last = F.greatest("last_analyzed", "last_autoanalyzed")  # NULLs skipped; NULL only when both are
    use = F.when(ops == 0, F.lit(0.0)).otherwise(F.try_divide(ops.cast("double"), F.col("live_rows")) * 100.0)
    out = snap.select(*TABLE_KEYS, "total_bytes", pretty_size("total_bytes").alias("total_size"), "live_rows",
                      ops.alias("operations"), last.cast("timestamp").alias("last_stat_upd"), use.alias("use_coef"))
    stale = F.col("last_stat_upd").isNull() | (F.to_date("last_stat_upd") <= F.lit(cutoff).cast("date"))
    big = F.expr(f"total_bytes div {1024 ** 3}") > (min_gib - 1)
    return out.where(stale & (F.col("use_coef") < max_use) & big)


# --- indexes

def rarely_used_indexes(indexes: DataFrame, stats: DataFrame, day: str, max_scans: int = 50) -> DataFrame:
    """Little-used indexes that serve no foreign key, with a deletable flag."""
    snap = snapshot(stats, day).select(*TABLE_KEYS, F.col("data_bytes").alias("table_bytes"),
                                      (F.col("n_inserts") + F.col("n_updates") + F.col("n_deletes")).alias("operations"),
                                      "foreign_keys")
    joined = indexes.join(snap, TABLE_KEYS, "left")
    serves_fk = F.coalesce(F.exists("foreign_keys", lambda fk: F.size(F.array_except(fk, F.col("cols"))) == 0),
                           F.lit(False))
    cand = joined.where((F.col("scans") < max_scans) & (~F.col("is_unique") | F.col("is_primary")) & ~serves_fk)
    per_table = cand.groupBy(*TABLE_KEYS).agg(F.count(F.lit(1)).alias("col_lists"),
                                              F.count_distinct("cols").alias("distinct_col_lists"))
    out = cand.join(per_table, TABLE_KEYS)
    deletable = ~F.col("is_primary") & F.coalesce(
        (F.col("table_bytes") == 0) | (F.col("operations") == 0) | (F.col("distinct_col_lists") != F.col("col_lists")),
        F.lit(False))
    return out.select("index_id", *TABLE_KEYS, "index_name", "scans", "bytes", "table_bytes", "operations",
                      "distinct_col_lists", "col_lists", F.coalesce(deletable, F.lit(False)).alias("deletable"))


def nullable_leading_indexes(indexes: DataFrame, stats: DataFrame, day: str) -> DataFrame:
    """Non-unique, non-partial indexes whose first column allows NULL."""
    snap = snapshot(stats, day).select(*TABLE_KEYS, "columns")
    cand = indexes.where(~F.col("is_unique") & ~F.col("is_partial")).join(snap, TABLE_KEYS)
    lead_col = F.filter("columns", lambda c: c["position"] == F.element_at("cols", 1))
    out = cand.withColumn("_lead", F.element_at(lead_col, 1))
    return out.where(F.col("_lead").isNotNull() & ~F.col("_lead.not_null")).select(
        "index_id", *TABLE_KEYS, "index_name", F.col("_lead.name").alias("nullable_field"), "bytes")


def overlapping_indexes(indexes: DataFrame) -> DataFrame:
    """Pairs of indexes on one table where one's column set lies inside the other's.

    A candidate pair is generated only when the wider index contains the
    narrower one's smallest column (a prefix filter on the sorted column
    set), so tables with many unrelated indexes do not produce all pairs.
    """
    sets = indexes.select("index_id", *TABLE_KEYS, "index_name", "bytes",
                          F.array_sort(F.array_distinct("cols")).alias("_set"))
    narrow = sets.select(*TABLE_KEYS, F.col("index_id").alias("narrow_index_id"),
                         F.col("index_name").alias("narrow_index_name"), F.col("bytes").alias("narrow_bytes"),
                         F.col("_set").alias("_ns"), F.element_at("_set", 1).alias("_probe"))
    wide = sets.select(*TABLE_KEYS, F.col("index_id").alias("wide_index_id"), F.col("index_name").alias("wide_index_name"),
                       F.col("bytes").alias("wide_bytes"), F.col("_set").alias("_ws"), F.explode("_set").alias("_probe"))
    pairs = narrow.join(wide, TABLE_KEYS + ["_probe"]).where(F.col("narrow_index_id") != F.col("wide_index_id"))
    contained = F.size(F.array_except("_ns", "_ws")) == 0
    same = F.size("_ns") == F.size("_ws")
    keep = contained & (~same | (F.col("narrow_index_id") < F.col("wide_index_id")))
    return pairs.where(keep).select(*TABLE_KEYS, "narrow_index_id", "wide_index_id", "narrow_index_name",
                                    "wide_index_name", "narrow_bytes", "wide_bytes")


def duplicate_indexes(indexes: DataFrame) -> DataFrame:
    """Groups of indexes with equal operator classes, ordered columns and collations."""
    group = TABLE_KEYS + ["opclasses", "cols", "collations"]
    agg = indexes.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n_indexes"), F.sum("bytes").alias("group_bytes"),
        F.array_sort(F.collect_list(F.struct("index_name", "bytes"))).alias("_members"))
    text = F.array_join(F.transform("_members", lambda m: F.concat(F.lit("idx="), m["index_name"], F.lit(", size="),
                                                                   m["bytes"].cast("string"))), "; ")
    return agg.where(F.col("n_indexes") > 1).select(*TABLE_KEYS, "cols", "n_indexes",
                                                    F.col("group_bytes").cast("long"), text.alias("duplicated_indexes"))


# --- process log

def process_key(name: str = "name_pr"):
    return F.regexp_replace(F.col(name), "(_start|_end)$", "")


def label_runs(log: DataFrame, as_of: str, max_hours: float = 1.0, ranges: int = 256) -> DataFrame:
    """Every start event with its label (or NULL) and the next event of its process."""
    keyed = log.withColumn("_proc", process_key())
    paired = next_row(keyed, "_proc", "id", ["name_pr", "created_at"], ranges)
    latest = log.agg(F.max("created_at").alias("_latest"))
    paired = with_stats(paired, latest)
    start = F.col("name_pr").endswith("start")
    nxt_start = F.col("next_name_pr").endswith("start")
    nxt_end = F.col("next_name_pr").endswith("end")
    limit = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(float(max_hours) * 3600))
    running = (F.col("created_at") == F.col("_latest")) & (F.col("created_at") < ts(as_of) - limit)
    unfinished = F.col("next_id").isNull() | nxt_start
    slow = nxt_end & (F.col("next_created_at") > F.col("created_at") + limit)
    label = F.when(running, RUNNING_OVER_HOUR).when(unfinished, NOT_FINISHED).when(slow, RAN_OVER_HOUR)
    return paired.where(start).withColumn("error", label)


def run_anomalies(log: DataFrame, as_of: str, days: int = 30, max_hours: float = 1.0) -> DataFrame:
    """Unfinished, slow and still-running processes whose start falls in the last ``days`` days."""
    labelled = label_runs(log, as_of, max_hours)
    since = F.to_date(ts(as_of) - F.make_dt_interval(F.lit(days)))
    out = labelled.where(F.col("error").isNotNull() & (F.to_date("created_at") > since))
    return out.select("id", "name_pr", "status", F.col("created_at").cast("timestamp"), "error")


# --- scheduler runs

def loaded_table(task_name: str = "task_name"):
    """The table a task loads: its name after the first '__' (NULL without one)."""
    return F.when(F.instr(F.col(task_name), "__") > 0,
                  F.expr(f"substr({task_name}, instr({task_name}, '__') + 2)"))


def midnight_days_before(as_of: str, days: int):
    return F.date_sub(F.to_date(ts(as_of)), days).cast("timestamp_ntz")


def mart_status(runs: DataFrame, tasks: DataFrame, deps: DataFrame, as_of: str) -> DataFrame:
    """Latest load since the start of yesterday for every table of every mart."""
    t = tasks.select("task_id", "task_name", loaded_table().alias("source_table")).where(F.col("source_table").isNotNull())
    recent = runs.where(F.col("started_at") >= midnight_days_before(as_of, 1)).join(t, "task_id")
    latest = latest_per_key(recent, ["source_table"], [F.coalesce("queued_at", "started_at"), F.col("run_id")],
                            ["run_id", "task_name", "status_cd", "started_at", "ended_at"])
    edges = deps.select("mart", "source_table").distinct()
    out = edges.join(latest, "source_table", "left")
    label = F.when(F.col("status_cd").isNull(), "To Day Not Queued") \
        .when(F.col("status_cd").isin("RUNNING", "SUCCESSFUL"), F.col("status_cd")) \
        .otherwise(F.concat(F.col("status_cd"), F.lit(" TO DAY")))
    return out.select("mart", "source_table", "run_id", "task_name", "status_cd",
                      F.col("started_at").cast("timestamp"), F.col("ended_at").cast("timestamp"), label.alias("status_label"))


def needed_tables(deps: DataFrame) -> DataFrame:
    """(mart, source_table, hops): the tables that each mart needs, directly or through other marts.

    Tables that are marts themselves are followed, not listed.  ``hops`` is the
    smallest number of dependencies between the two, 1 for a direct source.
    """
    edges = deps.select("mart", "source_table").distinct()
    marts = edges.select("mart").distinct()
    of_marts = edges.join(marts.select(F.col("mart").alias("source_table")), "source_table", "left_semi")
    between = shortest_paths(of_marts.select(F.col("mart").alias("src"), F.col("source_table").alias("dst")))
    reached = between.union(marts.select("mart", "mart", F.lit(0))).toDF("mart", "via", "hops")
    tables = edges.join(marts.select(F.col("mart").alias("source_table")), "source_table", "left_anti")
    direct = tables.select(F.col("mart").alias("via"), "source_table")
    return reached.join(direct, "via").groupBy("mart", "source_table").agg((F.min("hops") + 1).alias("hops"))


def mart_blockers(runs: DataFrame, tasks: DataFrame, deps: DataFrame, as_of: str) -> DataFrame:
    """The needed tables of each mart whose latest load since yesterday is not successful."""
    needed = needed_tables(deps)
    status = mart_status(runs, tasks, needed, as_of).where("status_label <> 'SUCCESSFUL'")
    return needed.join(status, ["mart", "source_table"]).select(
        "mart", "source_table", "hops", "status_label", "run_id", "started_at")


def mart_forecast(runs: DataFrame, tasks: DataFrame, deps: DataFrame, as_of: str) -> DataFrame:
    """Today's run state of each mart task with start and end predicted from recent successful runs."""
    t = tasks.select("task_id", "task_name", "task_desc", loaded_table().alias("_table"))
    marts = deps.select("mart", F.col("source_table").alias("_table")).distinct()
    order = [F.coalesce("queued_at", "started_at"), F.col("run_id")]
    payload = ["status_cd", "queued_at", "started_at", "ended_at", "error_desc"]
    window4 = runs.where(F.col("started_at") >= midnight_days_before(as_of, 4))
    recent = latest_per_key(window4, ["task_id"], order, payload)
    current = latest_per_key(runs.where(F.col("started_at") >= midnight_days_before(as_of, 1)), ["task_id"], order, payload)
    secs = lambda a, b: F.unix_micros(F.col(a).cast("timestamp")) / 1e6 - F.unix_micros(F.col(b).cast("timestamp")) / 1e6
    means = window4.where(F.col("status_cd") == "SUCCESSFUL").groupBy("task_id").agg(
        F.avg(secs("started_at", "queued_at")).alias("avg_wait_s"), F.avg(secs("ended_at", "started_at")).alias("avg_runtime_s"))
    r = recent.select("task_id", *[F.col(c).alias("r_" + c) for c in payload])
    c = current.select("task_id", *[F.col(c).alias("c_" + c) for c in payload])
    both_null = F.col("c_started_at").isNull() & F.col("c_ended_at").isNull()
    out = (t.join(marts, "_table").join(r, "task_id").join(c, "task_id", "left").join(means, "task_id", "left"))
    out = out.select(
        "mart", "task_id", "task_name", "task_desc",
        F.coalesce("c_status_cd", "r_status_cd").alias("status_cd"),
        F.coalesce("c_queued_at", "r_queued_at").alias("queued_at"),
        F.when(both_null, F.col("r_started_at")).otherwise(F.col("c_started_at")).alias("started_at"),
        F.when(both_null, F.col("r_ended_at")).otherwise(F.col("c_ended_at")).alias("ended_at"),
        F.coalesce("c_error_desc", "r_error_desc").alias("error_desc"), "avg_wait_s", "avg_runtime_s")
    add = lambda col, s: F.timestamp_micros(F.round(F.unix_micros(F.col(col).cast("timestamp")) + F.col(s) * 1e6).cast("long"))
    return out.select(
        "mart", "task_id", "task_name", "task_desc", "status_cd", F.col("queued_at").cast("timestamp"),
        F.col("started_at").cast("timestamp"), F.col("ended_at").cast("timestamp"), "error_desc", "avg_wait_s",
        "avg_runtime_s", add("queued_at", "avg_wait_s").alias("predicted_start"),
        add("started_at", "avg_runtime_s").alias("predicted_end"),
        (F.col("status_cd").isNull() & F.col("queued_at").isNull()).alias("not_queued"))


def task_run_summary(runs: DataFrame, tasks: DataFrame) -> DataFrame:
    """Run counts, successes, failures, last end and mean successful runtime per task with failures."""
    ok = F.col("status_cd") == "SUCCESSFUL"
    runtime = F.unix_micros(F.col("ended_at").cast("timestamp")) / 1e6 - F.unix_micros(F.col("started_at").cast("timestamp")) / 1e6
    agg = runs.groupBy("task_id").agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(ok).alias("successful"),
        F.count_if(F.col("status_cd") == "FAILED").alias("failed"), F.max("ended_at").alias("last_ended_at"),
        F.avg(F.when(ok, runtime)).alias("avg_runtime_s"))
    return agg.where(F.col("failed") > 0).join(tasks.select("task_id", "task_name"), "task_id").select(
        "task_id", "task_name", "runs", "successful", "failed", F.col("last_ended_at").cast("timestamp"), "avg_runtime_s")


# --- freshness and campaigns

def freshness(sources: Sequence[tuple[str, DataFrame, str, str, str | None]], as_of: str) -> DataFrame:
    """Latest created, updated and business time per table and a 't-N' label of whole days.

    ``sources`` holds (name, table, created column, updated column, business
    column or None); each is reduced to one row before the union.
    """
    parts = []
    for name, df, created, updated, business in sources:
        biz = F.max(business) if business else F.lit(None).cast("timestamp_ntz")
        parts.append(df.agg(F.lit(name).alias("name_of_table"), F.max(created).alias("created_on"),
                            F.max(updated).alias("updated_on"), biz.alias("max_business_time")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    days = F.floor((F.unix_micros(ts(as_of).cast("timestamp")) - F.unix_micros(F.col("max_business_time").cast("timestamp")))
                   / F.lit(86400 * 1_000_000))
    return out.select("name_of_table", F.col("created_on").cast("timestamp"), F.col("updated_on").cast("timestamp"),
                      F.col("max_business_time").cast("timestamp"),
                      F.when(F.col("max_business_time").isNotNull(), F.concat(F.lit("t-"), days.cast("string"))).alias("lag_label"))


def campaign_response(sent: DataFrame, responses: DataFrame, as_of: str, days: int = 7) -> DataFrame:
    """Messages and their responses per campaign, send day and channel over the last ``days`` days."""
    recent = sent.where(F.col("created_at") > ts(as_of) - F.make_dt_interval(F.lit(days)))
    per_message = responses.groupBy("task_id").agg(F.count(F.lit(1)).alias("_r"))
    joined = recent.join(per_message, "task_id", "left")
    return joined.groupBy("campaign_cd", F.to_date("created_at").alias("send_day"), "channel").agg(
        F.count(F.lit(1)).alias("communication_amount"), F.coalesce(F.sum("_r"), F.lit(0)).cast("long").alias("response_amount"))


# --- sessions

# Session owners and database watched by the idle-session rule, the tool
# whose forgotten sessions are reported, and the bulk-insert statement prefix.
IDLE_TOOL = "idle tool session"
LONG_INSERT = "long bulk insert"
NIGHT_INSERT = "night-time bulk insert"


def stale_sessions(sessions: DataFrame, as_of: str, tool_prefix: str, insert_prefix: str, idle_days: int = 2,
                   max_hours: float = 3.0, night: tuple[int, int] = (0, 5)) -> DataFrame:
    """Sessions to end, with a reason.

    Idle sessions of a desktop tool (``application`` begins with ``tool_prefix``)
    whose last statement began ``idle_days`` days or more ago, and running bulk
    inserts (statements that begin with ``insert_prefix``) that have taken
    ``max_hours`` or more or began in the night hours.  Case and leading blanks do
    not matter; a session that has run nothing is left alone.
    """
    now = ts(as_of)
    idle = ((F.lower("state") == "idle") & F.lower(F.ltrim("application")).startswith(tool_prefix.lower())
            & (F.col("query_start") <= now - F.make_dt_interval(F.lit(idle_days))))
    elapsed_h = (F.unix_micros(now.cast("timestamp")) - F.unix_micros(F.col("query_start").cast("timestamp"))) / 3.6e9
    insert = (F.lower("state") == "active") & F.lower(F.ltrim("query")).startswith(insert_prefix.lower())
    reason = F.when(idle, IDLE_TOOL).when(insert & (elapsed_h >= max_hours), LONG_INSERT) \
        .when(insert & F.hour("query_start").between(*night), NIGHT_INSERT)
    return sessions.withColumn("reason", reason).where(F.col("reason").isNotNull()) \
        .select("pid", "user_name", "db_name", "application", "state", "query", F.col("query_start").cast("timestamp"),
                elapsed_h.alias("elapsed_hours"), "reason")
