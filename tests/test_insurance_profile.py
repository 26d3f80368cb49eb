"""Profiling jobs over the insurance records, checked against DuckDB."""

import pytest

from stratum.plans import insurance as q

from .oracle import assert_same, duck

CASES = [
    (q.clean_policyholders, q.CLEAN_POLICYHOLDERS_SQL),
    (q.missing_profile, q.MISSING_PROFILE_SQL),
    (q.drop_sparsest_columns, q.DROP_SPARSEST_COLUMNS_SQL),
    (q.impute_missing, q.IMPUTE_MISSING_SQL),
    (q.duplicate_report, q.DUPLICATE_REPORT_SQL),
    (q.describe_columns, q.DESCRIBE_COLUMNS_SQL),
    (q.central_tendency, q.CENTRAL_TENDENCY_SQL),
    (q.dispersion_summary, q.DISPERSION_SUMMARY_SQL),
    (q.histogram_bins, q.HISTOGRAM_BINS_SQL),
    (q.box_summary, q.BOX_SUMMARY_SQL),
    (q.value_counts, q.VALUE_COUNTS_SQL),
    (q.share_of_total, q.SHARE_OF_TOTAL_SQL),
    (q.rows_above_threshold, q.ROWS_ABOVE_THRESHOLD_SQL),
    (q.stacked_series, q.STACKED_SERIES_SQL),
    (q.mean_interval, q.MEAN_INTERVAL_SQL),
    (q.standardize_columns, q.STANDARDIZE_COLUMNS_SQL),
    (q.l2_normalize_column, q.L2_NORMALIZE_COLUMN_SQL),
    (q.minmax_scale, q.MINMAX_SCALE_SQL),
    (q.gaussian_loglik, q.GAUSSIAN_LOGLIK_SQL),
    (q.kde_curve, q.KDE_CURVE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, job, sql, which):
    table_dir = request.getfixturevalue(which)
    assert_same(job(spark, table_dir), duck(table_dir, sql))
