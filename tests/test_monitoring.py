"""Monitoring reports checked against DuckDB on the regular and the odd tables."""

import pytest

from stratum.plans import monitoring as q

from .oracle import assert_same, duck

CASES = [
    (q.row_count_delta, q.ROW_COUNT_DELTA_SQL),
    (q.table_growth_history, q.TABLE_GROWTH_HISTORY_SQL),
    (q.largest_tables, q.LARGEST_TABLES_SQL),
    (q.cold_tables, q.COLD_TABLES_SQL),
    (q.rarely_used_indexes, q.RARELY_USED_INDEXES_SQL),
    (q.nullable_leading_indexes, q.NULLABLE_LEADING_INDEXES_SQL),
    (q.overlapping_indexes, q.OVERLAPPING_INDEXES_SQL),
    (q.duplicate_indexes, q.DUPLICATE_INDEXES_SQL),
    (q.run_anomalies, q.RUN_ANOMALIES_SQL),
    (q.mart_status, q.MART_STATUS_SQL),
    (q.mart_blockers, q.MART_BLOCKERS_SQL),
    (q.mart_forecast, q.MART_FORECAST_SQL),
    (q.task_run_summary, q.TASK_RUN_SUMMARY_SQL),
    (q.table_freshness, q.TABLE_FRESHNESS_SQL),
    (q.campaign_response, q.CAMPAIGN_RESPONSE_SQL),
    (q.series_over_time, q.SERIES_OVER_TIME_SQL),
    (q.count_distinct_per_group, q.COUNT_DISTINCT_PER_GROUP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, job, sql, which):
    table_dir = request.getfixturevalue(which)
    assert_same(job(spark, table_dir), duck(table_dir, sql))


def test_audit_runs_write_reports_and_events(spark, small_dir, tmp_path):
    out, log = str(tmp_path / "reports"), str(tmp_path / "log")
    q.run_index_audit(spark, small_dir, out, log)
    events = spark.read.parquet(log).orderBy("id").collect()
    assert len(events) == 8 and events[0]["name_pr"].endswith("_start") and events[-1]["name_pr"].endswith("_end")
    summary = {r["report"]: r["rows"] for r in q.index_monitoring(spark, small_dir).collect()}
    for name, rows in summary.items():
        assert spark.read.parquet(str(tmp_path / "reports" / name)).count() == rows
