"""Profiling and preparation jobs over the insurance records (``policyholders``).

These are the exploratory steps an analyst runs before testing or modelling:
cleaning, missing-value and duplicate reports, summaries, frequency tables,
chart tables, interval estimates, resampling and scaling.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import nan_to_null, normalized_text, present
from ..operators import clean, order_stats, profile
from ..sources import sinks
from ..sources.tables import read_table

TABLE = "policyholders"
NUMERIC = ["age", "bmi", "children", "charges"]
TEXT = ["sex", "smoker", "region"]
SEED = 42


def _records(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, TABLE)


def clean_policyholders(spark: SparkSession, table_dir: str) -> DataFrame:
    """NaN bmi as NULL, bmi and charges rounded to 3 places (half even), smoker as 1/0, repeats once."""
    df = _records(spark, table_dir)
    return clean.clean_records(df, ["bmi", "charges"], 3, nan_cols=["bmi"], flag_col="smoker")


CLEAN_POLICYHOLDERS_SQL = """
SELECT DISTINCT policy_id, age, sex,
       round_even(CASE WHEN isnan(bmi) THEN NULL ELSE bmi END, 3) AS bmi, children,
       CASE lower(trim(smoker)) WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END::INTEGER AS smoker,
       region, round_even(charges, 3) AS charges
FROM policyholders
"""


def write_clean_policyholders(spark: SparkSession, table_dir: str, target: str) -> None:
    """Replace the table at ``target`` by the cleaned records."""
    sinks.refresh(clean_policyholders(spark, table_dir), target)


def missing_profile(spark: SparkSession, table_dir: str) -> DataFrame:
    return profile.missing_profile(_records(spark, table_dir))


MISSING_PROFILE_SQL = """
WITH c AS (
  SELECT count(*) AS n,
    count(*) FILTER (WHERE policy_id IS NULL) AS policy_id, count(*) FILTER (WHERE age IS NULL) AS age,
    count(*) FILTER (WHERE sex IS NULL) AS sex, count(*) FILTER (WHERE bmi IS NULL OR isnan(bmi)) AS bmi,
    count(*) FILTER (WHERE children IS NULL) AS children, count(*) FILTER (WHERE smoker IS NULL) AS smoker,
    count(*) FILTER (WHERE region IS NULL) AS region,
    count(*) FILTER (WHERE charges IS NULL OR isnan(charges)) AS charges
  FROM policyholders)
SELECT column_name, data_type, (n - missing)::BIGINT AS non_missing, missing::BIGINT AS missing,
       round_even(100.0 * missing / n, 1) AS missing_pct
FROM (
  SELECT 'policy_id' AS column_name, 'bigint' AS data_type, policy_id AS missing, n FROM c UNION ALL
  SELECT 'age', 'bigint', age, n FROM c UNION ALL
  SELECT 'sex', 'string', sex, n FROM c UNION ALL
  SELECT 'bmi', 'double', bmi, n FROM c UNION ALL
  SELECT 'children', 'bigint', children, n FROM c UNION ALL
  SELECT 'smoker', 'string', smoker, n FROM c UNION ALL
  SELECT 'region', 'string', region, n FROM c UNION ALL
  SELECT 'charges', 'double', charges, n FROM c)
"""


def drop_sparsest_columns(spark: SparkSession, table_dir: str) -> DataFrame:
    """Columns ranked by missing values; the two sparsest are marked dropped."""
    return profile.sparsest_columns(_records(spark, table_dir), 2)


DROP_SPARSEST_COLUMNS_SQL = """
WITH m AS (
  SELECT 'policy_id' AS column_name, count(*) FILTER (WHERE policy_id IS NULL) AS missing FROM policyholders UNION ALL
  SELECT 'age', count(*) FILTER (WHERE age IS NULL) FROM policyholders UNION ALL
  SELECT 'sex', count(*) FILTER (WHERE sex IS NULL) FROM policyholders UNION ALL
  SELECT 'bmi', count(*) FILTER (WHERE bmi IS NULL OR isnan(bmi)) FROM policyholders UNION ALL
  SELECT 'children', count(*) FILTER (WHERE children IS NULL) FROM policyholders UNION ALL
  SELECT 'smoker', count(*) FILTER (WHERE smoker IS NULL) FROM policyholders UNION ALL
  SELECT 'region', count(*) FILTER (WHERE region IS NULL) FROM policyholders UNION ALL
  SELECT 'charges', count(*) FILTER (WHERE charges IS NULL OR isnan(charges)) FROM policyholders)
SELECT column_name, missing::BIGINT AS missing,
       (row_number() OVER (ORDER BY missing DESC, column_name))::INTEGER AS rank,
       row_number() OVER (ORDER BY missing DESC, column_name) <= 2 AS dropped
FROM m
"""


def write_without_sparsest(spark: SparkSession, table_dir: str, target: str, n: int = 2) -> DataFrame:
    """Write the table without its ``n`` sparsest columns to ``target``; return the ranking."""
    ranking, reduced = profile.drop_sparsest(_records(spark, table_dir), n)
    reduced.write.mode("overwrite").parquet(target)
    return ranking


def impute_missing(spark: SparkSession, table_dir: str) -> DataFrame:
    return clean.impute(_records(spark, table_dir), TEXT, NUMERIC, "other")


IMPUTE_MISSING_SQL = """
WITH med AS (
  SELECT median(age::DOUBLE) AS age, median(bmi) FILTER (WHERE NOT isnan(bmi)) AS bmi,
         median(children::DOUBLE) AS children, median(charges) FILTER (WHERE NOT isnan(charges)) AS charges
  FROM policyholders)
SELECT p.policy_id, coalesce(p.age::DOUBLE, med.age) AS age, coalesce(p.sex, 'other') AS sex,
       CASE WHEN p.bmi IS NULL OR isnan(p.bmi) THEN med.bmi ELSE p.bmi END AS bmi,
       coalesce(p.children::DOUBLE, med.children) AS children, coalesce(p.smoker, 'other') AS smoker,
       coalesce(p.region, 'other') AS region,
       CASE WHEN p.charges IS NULL OR isnan(p.charges) THEN med.charges ELSE p.charges END AS charges
FROM policyholders p, med
"""


def duplicate_report(spark: SparkSession, table_dir: str) -> DataFrame:
    return profile.duplicate_report(_records(spark, table_dir))


DUPLICATE_REPORT_SQL = """
SELECT count(*)::BIGINT AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM policyholders))::BIGINT AS distinct_rows,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM policyholders)))::BIGINT AS duplicate_rows
FROM policyholders
"""


def describe_columns(spark: SparkSession, table_dir: str) -> DataFrame:
    df = _records(spark, table_dir).where(F.col("region").isNotNull())
    return profile.describe(df, NUMERIC, ["region"])


_LONG_SQL = """
  SELECT region, 'age' AS column_name, age::DOUBLE AS value FROM policyholders UNION ALL
  SELECT region, 'bmi', bmi FROM policyholders UNION ALL
  SELECT region, 'children', children::DOUBLE FROM policyholders UNION ALL
  SELECT region, 'charges', charges FROM policyholders
"""

DESCRIBE_COLUMNS_SQL = f"""
WITH l AS ({_LONG_SQL})
SELECT region, column_name, count(*)::BIGINT AS n, avg(value) AS mean,
       CASE WHEN count(*) >= 2 THEN stddev_samp(value) END AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
       quantile_cont(value, 0.75) AS q3, max(value) AS max
FROM l WHERE region IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
GROUP BY region, column_name
"""


def central_tendency(spark: SparkSession, table_dir: str) -> DataFrame:
    return profile.central_tendency(_records(spark, table_dir), ["bmi", "charges"])


CENTRAL_TENDENCY_SQL = f"""
WITH l AS ({_LONG_SQL}),
v AS (SELECT column_name, value FROM l WHERE column_name IN ('bmi', 'charges') AND value IS NOT NULL AND NOT isnan(value)),
f AS (SELECT column_name, value, count(*) AS c FROM v GROUP BY ALL),
m AS (SELECT column_name, value AS mode, c AS mode_count,
             row_number() OVER (PARTITION BY column_name ORDER BY c DESC, value) AS r FROM f)
SELECT s.column_name, s.mean, s.median, m.mode, m.mode_count::BIGINT AS mode_count
FROM (SELECT column_name, avg(value) AS mean, median(value) AS median FROM v GROUP BY column_name) s
JOIN m ON m.column_name = s.column_name AND m.r = 1
"""


def dispersion_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    return profile.dispersion(_records(spark, table_dir), ["bmi", "charges"])


DISPERSION_SUMMARY_SQL = f"""
WITH l AS ({_LONG_SQL}),
v AS (SELECT column_name, value FROM l WHERE column_name IN ('bmi', 'charges') AND value IS NOT NULL AND NOT isnan(value)),
r AS (SELECT column_name, value, row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS pos,
             count(*) OVER (PARTITION BY column_name) AS n FROM v),
q AS (SELECT column_name,
        (max(value) FILTER (WHERE pos = floor((n - 1) * 0.25)) + max(value) FILTER (WHERE pos = ceil((n - 1) * 0.25))) / 2 AS q1_mid,
        (max(value) FILTER (WHERE pos = floor((n - 1) * 0.75)) + max(value) FILTER (WHERE pos = ceil((n - 1) * 0.75))) / 2 AS q3_mid,
        max(value) - min(value) AS value_range, stddev_samp(value) AS std
      FROM r GROUP BY column_name)
SELECT column_name, value_range, std, q1_mid, q3_mid, q3_mid - q1_mid AS iqr FROM q
"""


def histogram_bins(spark: SparkSession, table_dir: str) -> DataFrame:
    df = _records(spark, table_dir).withColumn("smoker", normalized_text("smoker")) \
        .where(F.col("smoker").isin("yes", "no"))
    return profile.histogram(df, "charges", 10, ["smoker"])


HISTOGRAM_BINS_SQL = """
WITH d AS (SELECT lower(trim(smoker)) AS smoker, charges FROM policyholders
           WHERE lower(trim(smoker)) IN ('yes', 'no') AND charges IS NOT NULL AND NOT isnan(charges)),
g AS (SELECT smoker, CASE WHEN min(charges) = max(charges) THEN min(charges) - 0.5 ELSE min(charges) END AS lo,
             CASE WHEN min(charges) = max(charges) THEN max(charges) + 0.5 ELSE max(charges) END AS hi,
             count(*) AS n FROM d GROUP BY smoker),
b AS (SELECT g.*, (hi - lo) / 10 AS w, bin FROM g, range(1, 11) t(bin)),
c AS (SELECT d.smoker, least(floor((d.charges - g.lo) / ((g.hi - g.lo) / 10)) + 1, 10)::INTEGER AS bin, count(*) AS n
      FROM d JOIN g USING (smoker) GROUP BY ALL)
SELECT b.smoker, b.bin::INTEGER AS bin, b.lo + (b.bin - 1) * b.w AS lower, b.lo + b.bin * b.w AS upper,
       coalesce(c.n, 0)::BIGINT AS n, coalesce(c.n, 0) / (b.n * b.w) AS density
FROM b LEFT JOIN c ON c.smoker = b.smoker AND c.bin = b.bin
"""


def box_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    return profile.box_summary(_records(spark, table_dir), NUMERIC, 1.5)


BOX_SUMMARY_SQL = f"""
WITH l AS ({_LONG_SQL}),
v AS (SELECT column_name, value FROM l WHERE value IS NOT NULL AND NOT isnan(value)),
q AS (SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM v GROUP BY column_name),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS hf FROM q)
SELECT f.column_name, f.q1, f.median, f.q3, f.iqr,
       min(v.value) FILTER (WHERE v.value >= f.lf) AS lower_whisker,
       max(v.value) FILTER (WHERE v.value <= f.hf) AS upper_whisker,
       count(*) FILTER (WHERE v.value < f.lf)::BIGINT AS low_outliers,
       count(*) FILTER (WHERE v.value > f.hf)::BIGINT AS high_outliers
FROM f JOIN v USING (column_name) GROUP BY f.column_name, f.q1, f.median, f.q3, f.iqr
"""


def value_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    return profile.value_counts(_records(spark, table_dir), "region")


VALUE_COUNTS_SQL = """
SELECT region, count(*)::BIGINT AS n, count(*) / sum(count(*)) OVER () AS share,
       (row_number() OVER (ORDER BY count(*) DESC, region))::INTEGER AS rank
FROM policyholders WHERE region IS NOT NULL GROUP BY region
"""


def share_of_total(spark: SparkSession, table_dir: str) -> DataFrame:
    return profile.share_of_total(_records(spark, table_dir), "region", "charges", "total_charges")


SHARE_OF_TOTAL_SQL = """
SELECT region, sum(charges) AS total_charges, 100.0 * sum(charges) / sum(sum(charges)) OVER () AS pct
FROM policyholders WHERE region IS NOT NULL GROUP BY region
"""


def rows_above_threshold(spark: SparkSession, table_dir: str) -> DataFrame:
    return profile.rows_above(_records(spark, table_dir), "region", "charges", 30000.0)


ROWS_ABOVE_THRESHOLD_SQL = """
SELECT region, count(*) FILTER (WHERE charges > 30000)::BIGINT AS above, count(*)::BIGINT AS total,
       count(*) FILTER (WHERE charges > 30000) / count(*) AS share
FROM policyholders WHERE region IS NOT NULL GROUP BY region
"""


def stacked_series(spark: SparkSession, table_dir: str) -> DataFrame:
    df = _records(spark, table_dir).withColumn("smoker", normalized_text("smoker")) \
        .where(F.col("smoker").isin("yes", "no") & F.col("region").isNotNull())
    return profile.stacked_series(df, "region", "smoker", "charges", ["no", "yes"]) \
        .select("region", "smoker", "mean_charges", "err", "base", "top")


STACKED_SERIES_SQL = """
WITH g AS (SELECT region, lower(trim(smoker)) AS smoker, avg(charges) AS mean_charges, stddev_samp(charges) AS err
           FROM policyholders WHERE region IS NOT NULL AND lower(trim(smoker)) IN ('yes', 'no') GROUP BY ALL)
SELECT region, smoker, mean_charges, err,
       coalesce(sum(mean_charges) OVER (PARTITION BY region ORDER BY smoker ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) AS base,
       coalesce(sum(mean_charges) OVER (PARTITION BY region ORDER BY smoker ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) + mean_charges AS top
FROM g
"""


def mean_interval(spark: SparkSession, table_dir: str) -> DataFrame:
    return profile.mean_interval(_records(spark, table_dir), ["bmi", "charges"], (1.96, 3.0))


MEAN_INTERVAL_SQL = f"""
WITH l AS ({_LONG_SQL}),
m AS (SELECT column_name, count(*) AS n, avg(value) AS mean, stddev_pop(value) AS sigma FROM l
      WHERE column_name IN ('bmi', 'charges') AND value IS NOT NULL AND NOT isnan(value) GROUP BY column_name)
SELECT column_name, z, n::BIGINT AS n, mean, sigma, z * sigma / sqrt(n) AS half_width,
       mean - z * sigma / sqrt(n) AS lower, mean + z * sigma / sqrt(n) AS upper
FROM m, (VALUES (1.96::DOUBLE), (3.0::DOUBLE)) t(z)
"""


def bootstrap_means(spark: SparkSession, table_dir: str) -> DataFrame:
    return clean.bootstrap_means(_records(spark, table_dir), "charges", 300, 12, SEED)


def approx_quartiles(spark: SparkSession, table_dir: str) -> DataFrame:
    """Approximate quartiles per region with rank error well under 1% (accuracy 10,000).

    ``percentile_approx`` keeps a bounded sketch per group and returns actual
    values of the group, so it suits groups too large for exact ranking.
    """
    df = _records(spark, table_dir).where(F.col("region").isNotNull() & present("charges"))
    q = F.percentile_approx("charges", [0.25, 0.5, 0.75], 10000)
    return df.groupBy("region").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")) \
        .select("region", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))


def standardize_columns(spark: SparkSession, table_dir: str) -> DataFrame:
    return clean.standardize(_records(spark, table_dir), ["bmi", "charges"], ddof=1, keep=["policy_id"])


STANDARDIZE_COLUMNS_SQL = """
WITH s AS (SELECT avg(bmi) FILTER (WHERE NOT isnan(bmi)) AS mb, stddev_samp(bmi) FILTER (WHERE NOT isnan(bmi)) AS sb,
                  avg(charges) FILTER (WHERE NOT isnan(charges)) AS mc,
                  stddev_samp(charges) FILTER (WHERE NOT isnan(charges)) AS sc FROM policyholders)
SELECT policy_id,
       CASE WHEN bmi IS NULL OR isnan(bmi) OR sb = 0 THEN NULL ELSE (bmi - mb) / sb END AS bmi_z,
       CASE WHEN charges IS NULL OR isnan(charges) OR sc = 0 THEN NULL ELSE (charges - mc) / sc END AS charges_z
FROM policyholders, s
"""


def l2_normalize_column(spark: SparkSession, table_dir: str) -> DataFrame:
    return clean.l2_normalize(_records(spark, table_dir), "charges", "charges_unit", keep=["policy_id"])


L2_NORMALIZE_COLUMN_SQL = """
WITH s AS (SELECT sqrt(sum(charges * charges)) AS norm FROM policyholders)
SELECT policy_id, CASE WHEN norm > 0 THEN charges / norm END AS charges_unit FROM policyholders, s
"""


def minmax_scale(spark: SparkSession, table_dir: str) -> DataFrame:
    return clean.minmax_scale(_records(spark, table_dir), ["age", "bmi", "charges"], keep=["policy_id"])


MINMAX_SCALE_SQL = """
WITH s AS (SELECT min(age) AS a0, max(age) AS a1,
                  min(bmi) FILTER (WHERE NOT isnan(bmi)) AS b0, max(bmi) FILTER (WHERE NOT isnan(bmi)) AS b1,
                  min(charges) FILTER (WHERE NOT isnan(charges)) AS c0,
                  max(charges) FILTER (WHERE NOT isnan(charges)) AS c1 FROM policyholders)
SELECT policy_id,
  CASE WHEN age IS NULL THEN NULL WHEN a1 = a0 THEN 0.0 ELSE (age - a0)::DOUBLE / (a1 - a0) END AS age_scaled,
  CASE WHEN bmi IS NULL OR isnan(bmi) THEN NULL WHEN b1 = b0 THEN 0.0 ELSE (bmi - b0) / (b1 - b0) END AS bmi_scaled,
  CASE WHEN charges IS NULL OR isnan(charges) THEN NULL WHEN c1 = c0 THEN 0.0 ELSE (charges - c0) / (c1 - c0) END AS charges_scaled
FROM policyholders, s
"""


def sample_exact(spark: SparkSession, table_dir: str) -> DataFrame:
    return clean.sample_exact(_records(spark, table_dir), 140, SEED)


def train_test_split(spark: SparkSession, table_dir: str) -> DataFrame:
    return clean.train_test_split(_records(spark, table_dir), 0.2, SEED)


def gaussian_loglik(spark: SparkSession, table_dir: str) -> DataFrame:
    """Normal fit of bmi (population deviation) and each record's log density and density."""
    df = _records(spark, table_dir)
    stats = df.agg(F.avg(nan_to_null("bmi")).alias("_m"), F.stddev_pop(nan_to_null("bmi")).alias("_s"))
    z = (F.col("bmi") - F.col("_m")) / F.col("_s")
    logpdf = F.when(present("bmi"), -F.log(F.col("_s")) - F.lit(math.log(2 * math.pi) / 2) - z * z / 2)
    return clean.with_stats(df, stats).select("policy_id", "bmi", logpdf.alias("logpdf"), F.exp(logpdf).alias("pdf"))


GAUSSIAN_LOGLIK_SQL = """
WITH s AS (SELECT avg(bmi) AS m, stddev_pop(bmi) AS sd FROM policyholders WHERE NOT isnan(bmi))
SELECT policy_id, bmi,
  CASE WHEN bmi IS NULL OR isnan(bmi) THEN NULL ELSE -ln(sd) - ln(2 * pi()) / 2 - ((bmi - m) / sd) ^ 2 / 2 END AS logpdf,
  CASE WHEN bmi IS NULL OR isnan(bmi) THEN NULL ELSE exp(-ln(sd) - ln(2 * pi()) / 2 - ((bmi - m) / sd) ^ 2 / 2) END AS pdf
FROM policyholders, s
"""


def kde_curve(spark: SparkSession, table_dir: str) -> DataFrame:
    from ..operators.density import kde_on_grid
    df = _records(spark, table_dir)
    return kde_on_grid(df, "bmi", points=1000)


KDE_CURVE_SQL = """
WITH v AS (SELECT bmi AS x FROM policyholders WHERE bmi IS NOT NULL AND NOT isnan(bmi)),
s AS (SELECT count(*) AS n, min(x) AS lo, max(x) AS hi, stddev_samp(x) * pow(count(*), -0.2) AS h FROM v),
g AS (SELECT i AS point, CASE WHEN i = 1000 THEN hi ELSE lo + (hi - lo) * (i - 1) / 999.0 END AS gx, n, h
      FROM s, range(1, 1001) t(i))
SELECT g.point::INTEGER AS point, g.gx AS x,
       sum(exp(-0.5 * pow((g.gx - v.x) / g.h, 2))) / sqrt(2 * pi()) / (g.n * g.h) AS density, g.h AS bandwidth
FROM g, v GROUP BY g.point, g.gx, g.n, g.h
"""
