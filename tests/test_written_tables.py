"""Jobs that leave tables behind: what they write is what the matching report returns."""

from pyspark.sql import functions as F

from stratum.plans import insurance, monitoring


def _rows(df):
    return sorted(map(repr, df.select(sorted(df.columns)).collect()))


def test_cleaned_and_reduced_records(spark, small_dir, tmp_path):
    for _ in range(2):
        insurance.write_clean_policyholders(spark, small_dir, str(tmp_path / "clean"))
    assert _rows(spark.read.parquet(str(tmp_path / "clean"))) == _rows(insurance.clean_policyholders(spark, small_dir))
    insurance.write_without_sparsest(spark, small_dir, str(tmp_path / "reduced"))
    assert len(spark.read.parquet(str(tmp_path / "reduced")).columns) == 6


def test_row_counts_are_compared_with_the_last_run(spark, small_dir, tmp_path):
    out, log = str(tmp_path / "reports"), str(tmp_path / "log")
    before, today = monitoring.PREVIOUS_DAY, monitoring.CURRENT_DAY
    monitoring.run_daily_monitoring(spark, small_dir, out, log, before)
    for _ in range(2):  # a repeated run must not compare with itself
        monitoring.run_daily_monitoring(spark, small_dir, out, log, today)
    assert _rows(spark.read.parquet(out + "/row_count_delta")) == _rows(monitoring.row_count_delta(spark, small_dir))
    # Kept counts win over the snapshot table: raise one day's counts and the change shrinks.
    baseline = spark.read.parquet(out + "/row_count_baseline")
    raised = str(tmp_path / "raised")
    baseline.withColumn("live_rows", F.col("live_rows") + 5).write.partitionBy("day").parquet(raised)
    shifted = monitoring.changes_since_baseline(spark, small_dir, raised, today)
    assert shifted.agg(F.sum("delta")).first()[0] == \
        monitoring.row_count_delta(spark, small_dir).agg(F.sum("delta") - 5 * F.count("delta")).first()[0]
