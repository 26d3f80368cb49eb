"""Smoker-status models over the insurance records, and the message-volume forecast.

``model_rows`` is the shared input: labelled feature rows [age, bmi,
children, charges] with a fixed 80/20 split (test when policy_id is
divisible by 5).  Classifiers train on the train split and score the test
split; the reports summarise those scores.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import likelihoods as likelihood_models
from ..operators import models, neighbors
from ..operators.likelihoods import KernelDensity, Likelihood, Normal
from ..session import stored
from ..sources import sinks
from ..sources.tables import read_table

FEATURES = ["age", "bmi", "children", "charges"]
K_NEIGHBOURS = 5
GRID_KS = list(range(4, 27, 2))
SEED = 42


def model_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    return models.labelled_rows(read_table(spark, table_dir, "policyholders"), "policy_id", FEATURES, "smoker")


MODEL_ROWS_SQL = """
SELECT DISTINCT ON (policy_id) policy_id, [age::DOUBLE, bmi, children::DOUBLE, charges] AS features,
       CASE WHEN lower(trim(smoker)) = 'yes' THEN 1 ELSE 0 END::INTEGER AS label,
       CASE WHEN policy_id % 5 = 0 THEN 'test' ELSE 'train' END AS split
FROM policyholders
WHERE lower(trim(smoker)) IN ('yes', 'no') AND age IS NOT NULL AND children IS NOT NULL
  AND bmi IS NOT NULL AND NOT isnan(bmi) AND charges IS NOT NULL AND NOT isnan(charges)
"""

_ROWS_CTE = f"m AS ({MODEL_ROWS_SQL})"


def _split(spark: SparkSession, table_dir: str, which: str) -> DataFrame:
    return model_rows(spark, table_dir).where(F.col("split") == which)


def naive_bayes_fit(spark: SparkSession, table_dir: str) -> DataFrame:
    return models.naive_bayes_fit(_split(spark, table_dir, "train"), FEATURES)


NAIVE_BAYES_FIT_SQL = f"""
WITH {_ROWS_CTE},
t AS (SELECT label, unnest(features) AS x, generate_subscripts(features, 1) - 1 AS feature_index FROM m WHERE split = 'train')
SELECT label, feature_index::INTEGER AS feature_index, ['age', 'bmi', 'children', 'charges'][feature_index + 1] AS feature,
       count(*)::BIGINT AS n, count(*) / (SELECT count(*) FROM m WHERE split = 'train') AS prior,
       avg(x) AS mean, stddev_pop(x) AS std
FROM t GROUP BY label, feature_index
"""


def naive_bayes_predict(spark: SparkSession, table_dir: str) -> DataFrame:
    model = naive_bayes_fit(spark, table_dir)
    return models.naive_bayes_predict(model, _split(spark, table_dir, "test"), "policy_id")


NAIVE_BAYES_PREDICT_SQL = f"""
WITH {_ROWS_CTE},
t AS (SELECT label, unnest(features) AS x, generate_subscripts(features, 1) AS fi FROM m WHERE split = 'train'),
f AS (SELECT label, fi, count(*) / (SELECT count(*) FROM m WHERE split = 'train') AS prior, avg(x) AS mu, stddev_pop(x) AS sd
      FROM t GROUP BY label, fi),
s AS (SELECT q.policy_id, q.label AS true_label, f.label,
             ln(any_value(f.prior)) + sum(-ln(f.sd) - 0.5 * ln(2 * pi()) - pow((q.features[f.fi] - f.mu) / f.sd, 2) / 2) AS score
      FROM m q, f WHERE q.split = 'test' GROUP BY q.policy_id, q.label, f.label),
w AS (SELECT policy_id, any_value(true_label) AS label, max(score) FILTER (WHERE label = 0) AS s0,
             max(score) FILTER (WHERE label = 1) AS s1 FROM s GROUP BY policy_id)
SELECT policy_id, label, exp(s0 - (greatest(s0, s1) + ln(exp(s0 - greatest(s0, s1)) + exp(s1 - greatest(s0, s1))))) AS prob_0,
       exp(s1 - (greatest(s0, s1) + ln(exp(s0 - greatest(s0, s1)) + exp(s1 - greatest(s0, s1))))) AS prob_1,
       CASE WHEN s1 > s0 THEN 1 ELSE 0 END::INTEGER AS prediction
FROM w
"""


def confusion_matrix(spark: SparkSession, table_dir: str) -> DataFrame:
    return models.confusion_matrix(naive_bayes_predict(spark, table_dir))


CONFUSION_MATRIX_SQL = f"""
WITH p AS ({NAIVE_BAYES_PREDICT_SQL})
SELECT g.label, g.prediction, count(p.policy_id)::BIGINT AS n
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) g(label, prediction)
LEFT JOIN p ON p.label = g.label AND p.prediction = g.prediction GROUP BY g.label, g.prediction
"""


def classification_report(spark: SparkSession, table_dir: str) -> DataFrame:
    return models.classification_report(naive_bayes_predict(spark, table_dir))


def knn_classify(spark: SparkSession, table_dir: str) -> DataFrame:
    rows = model_rows(spark, table_dir)
    return neighbors.knn_classify(rows.where("split = 'train'"), rows.where("split = 'test'"), "policy_id",
                                  "features", "label", K_NEIGHBOURS)


KNN_CLASSIFY_SQL = f"""
WITH {_ROWS_CTE},
d AS (SELECT q.policy_id, q.label, r.label AS rl,
             row_number() OVER (PARTITION BY q.policy_id ORDER BY
               pow(q.features[1] - r.features[1], 2) + pow(q.features[2] - r.features[2], 2)
               + pow(q.features[3] - r.features[3], 2) + pow(q.features[4] - r.features[4], 2), r.policy_id) AS rk
      FROM m q, m r WHERE q.split = 'test' AND r.split = 'train')
SELECT policy_id, label, sum(rl)::INTEGER AS votes_1, CASE WHEN 2 * sum(rl) > count(*) THEN 1 ELSE 0 END::INTEGER AS prediction
FROM d WHERE rk <= 5 GROUP BY policy_id, label
"""


def approx_knn_classify(spark: SparkSession, table_dir: str) -> DataFrame:
    rows = model_rows(spark, table_dir)
    return neighbors.approx_knn_classify(rows.where("split = 'train'"), rows.where("split = 'test'"), "policy_id",
                                         "features", "label", K_NEIGHBOURS)


def grid_search_cv(spark: SparkSession, table_dir: str) -> DataFrame:
    return models.knn_grid_search(_split(spark, table_dir, "train"), "policy_id", GRID_KS, 6)


GRID_SEARCH_CV_SQL = f"""
WITH {_ROWS_CTE},
t AS (SELECT *, ((row_number() OVER (PARTITION BY label ORDER BY policy_id)) - 1) % 6 AS fold FROM m WHERE split = 'train'),
d AS (SELECT q.policy_id, q.label, q.fold, r.label AS rl,
             row_number() OVER (PARTITION BY q.policy_id ORDER BY
               pow(q.features[1] - r.features[1], 2) + pow(q.features[2] - r.features[2], 2)
               + pow(q.features[3] - r.features[3], 2) + pow(q.features[4] - r.features[4], 2), r.policy_id) AS rk
      FROM t q, t r WHERE q.fold <> r.fold),
k AS (SELECT unnest(range(4, 27, 2)) AS k),
v AS (SELECT k.k, d.policy_id, any_value(d.label) AS label, any_value(d.fold) AS fold,
             CASE WHEN 2 * sum(d.rl) > count(*) THEN 1 ELSE 0 END AS pred
      FROM d, k WHERE d.rk <= k.k GROUP BY k.k, d.policy_id),
f AS (SELECT k, fold, avg(CASE WHEN pred = label THEN 1.0 ELSE 0.0 END) AS acc FROM v GROUP BY k, fold),
a AS (SELECT k, avg(acc) AS mean_accuracy FROM f GROUP BY k)
SELECT k::INTEGER AS k, mean_accuracy, row_number() OVER (ORDER BY mean_accuracy DESC, k) = 1 AS best FROM a
"""


def kde_naive_bayes(spark: SparkSession, table_dir: str) -> DataFrame:
    rows = model_rows(spark, table_dir)
    return models.kde_naive_bayes(rows.where("split = 'train'"), rows.where("split = 'test'"), "policy_id", 1.0)


#: Likelihoods of age, bmi, children and charges.
LIKELIHOODS = (KernelDensity(), Normal(), KernelDensity(), KernelDensity())


def naive_bayes_by_feature(spark: SparkSession, table_dir: str, likelihoods: Sequence[Likelihood] = LIKELIHOODS) -> DataFrame:
    """Smoker status with a normal likelihood for bmi and kernel densities for the other features."""
    rows = model_rows(spark, table_dir)
    return likelihood_models.naive_bayes_by_feature(rows.where("split = 'train'"), rows.where("split = 'test'"), "policy_id", likelihoods)


KDE_NAIVE_BAYES_SQL = f"""
WITH {_ROWS_CTE},
tr AS (SELECT * FROM m WHERE split = 'train'),
s AS (SELECT avg(features[1]) m1, stddev_pop(features[1]) s1, avg(features[2]) m2, stddev_pop(features[2]) s2,
             avg(features[3]) m3, stddev_pop(features[3]) s3, avg(features[4]) m4, stddev_pop(features[4]) s4 FROM tr),
z AS (SELECT policy_id, label, split, (features[1] - m1) / s1 AS z1, (features[2] - m2) / s2 AS z2,
             (features[3] - m3) / s3 AS z3, (features[4] - m4) / s4 AS z4 FROM m, s),
c AS (SELECT label, count(*) AS nc FROM tr GROUP BY label),
k AS (SELECT q.policy_id, r.label AS cl,
             sum(exp(-0.5 * pow(q.z1 - r.z1, 2))) AS k1, sum(exp(-0.5 * pow(q.z2 - r.z2, 2))) AS k2,
             sum(exp(-0.5 * pow(q.z3 - r.z3, 2))) AS k3, sum(exp(-0.5 * pow(q.z4 - r.z4, 2))) AS k4
      FROM z q, z r WHERE q.split = 'test' AND r.split = 'train' GROUP BY q.policy_id, r.label),
sc AS (SELECT k.policy_id, k.cl, ln(c.nc / (SELECT count(*) FROM tr))
              + ln(k1 / (c.nc * sqrt(2 * pi()))) + ln(k2 / (c.nc * sqrt(2 * pi())))
              + ln(k3 / (c.nc * sqrt(2 * pi()))) + ln(k4 / (c.nc * sqrt(2 * pi()))) AS score
       FROM k JOIN c ON c.label = k.cl),
w AS (SELECT policy_id, max(score) FILTER (WHERE cl = 0) AS s0, max(score) FILTER (WHERE cl = 1) AS s1 FROM sc GROUP BY policy_id),
p AS (SELECT policy_id, exp(s1 - (greatest(s0, s1) + ln(exp(s0 - greatest(s0, s1)) + exp(s1 - greatest(s0, s1))))) AS prob_1 FROM w)
SELECT t.policy_id, t.label, p.prob_1, CASE WHEN p.prob_1 > 0.5 THEN 1 ELSE 0 END::INTEGER AS prediction
FROM m t LEFT JOIN p USING (policy_id) WHERE t.split = 'test'
"""


def logistic_classifier(spark: SparkSession, table_dir: str) -> DataFrame:
    rows = model_rows(spark, table_dir)
    return models.logistic(rows.where("split = 'train'"), rows.where("split = 'test'"), "policy_id", 1.0)


def linear_svm_classifier(spark: SparkSession, table_dir: str) -> DataFrame:
    rows = model_rows(spark, table_dir)
    return models.linear_svm(rows.where("split = 'train'"), rows.where("split = 'test'"), "policy_id", 1.0)


def kernel_svm_classifier(spark: SparkSession, table_dir: str) -> DataFrame:
    """RBF-kernel SVM through 200 Nystroem landmarks; the scores of the test rows."""
    rows = model_rows(spark, table_dir)
    return models.kernel_svm(rows.where("split = 'train'"), rows.where("split = 'test'"), "policy_id", "rbf", 200, SEED)


KERNELS = ("linear", "rbf", "poly", "sigmoid")


def svm_kernel_search(spark: SparkSession, table_dir: str) -> DataFrame:
    """Which kernel classifies smokers best in cross-validation."""
    return models.svm_kernel_search(_split(spark, table_dir, "train"), "policy_id", KERNELS)


def run_svm_kernel_search(spark: SparkSession, table_dir: str, out_dir: str) -> DataFrame:
    """Refit the best kernel on all train rows; write the scores of the test rows, their confusion matrix and report."""
    found = stored(svm_kernel_search(spark, table_dir))
    best = found.where("best").first()["kernel"]
    rows = model_rows(spark, table_dir)
    sinks.refresh(models.kernel_svm(rows.where("split = 'train'"), rows.where("split = 'test'"), "policy_id", best), sinks.path(out_dir, "predictions"))
    scored = spark.read.parquet(sinks.path(out_dir, "predictions"))
    sinks.refresh(models.confusion_matrix(scored), sinks.path(out_dir, "confusion_matrix"))
    sinks.refresh(models.classification_report(scored), sinks.path(out_dir, "classification_report"))
    return found


def classifier_comparison(spark: SparkSession, table_dir: str) -> DataFrame:
    """Held-out accuracy of the four classifiers on the same test rows."""
    parts = [models.accuracy(logistic_classifier(spark, table_dir), "logistic"),
             models.accuracy(linear_svm_classifier(spark, table_dir), "linear_svm"),
             models.accuracy(knn_classify(spark, table_dir), "knn"),
             models.accuracy(naive_bayes_predict(spark, table_dir), "naive_bayes")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ols_fit(spark: SparkSession, table_dir: str) -> DataFrame:
    rows = model_rows(spark, table_dir).select("label", F.col("features")[0].alias("age"),
                                               F.col("features")[3].alias("charges"))
    return models.ols(rows, "age", "charges", ["label"])


OLS_FIT_SQL = f"""
WITH {_ROWS_CTE}
SELECT label, count(*)::BIGINT AS n,
       CASE WHEN var_pop(features[1]) > 0 THEN covar_pop(features[1], features[4]) / var_pop(features[1]) END AS slope,
       avg(features[4]) - CASE WHEN var_pop(features[1]) > 0 THEN covar_pop(features[1], features[4]) / var_pop(features[1]) END * avg(features[1]) AS intercept,
       CASE WHEN var_pop(features[1]) > 0 AND var_pop(features[4]) > 0
            THEN pow(covar_pop(features[1], features[4]), 2) / (var_pop(features[1]) * var_pop(features[4])) END AS r2
FROM m GROUP BY label
"""


def horizon_forecast(spark: SparkSession, table_dir: str) -> DataFrame:
    daily = read_table(spark, table_dir, "communications").groupBy(F.to_date("created_at").alias("day")) \
        .agg(F.count(F.lit(1)).alias("n"))
    return models.horizon_forecast(daily, "day", "n", 14)


HORIZON_FORECAST_SQL = """
WITH d AS (SELECT created_at::DATE AS day, count(*) AS n FROM communications GROUP BY 1),
p AS (SELECT day, n, row_number() OVER (ORDER BY day) AS pos, count(*) OVER () AS last FROM d),
x AS (SELECT a.n AS x, b.n AS y FROM p a JOIN p b ON b.pos = a.pos + 14),
f AS (SELECT covar_pop(x, y) / var_pop(x) AS slope, avg(y) - covar_pop(x, y) / var_pop(x) * avg(x) AS intercept FROM x)
SELECT day, n::BIGINT AS value, intercept + slope * n AS predicted, slope, intercept FROM p, f WHERE pos > last - 14
"""


def knn_best_k(spark: SparkSession, table_dir: str) -> DataFrame:
    """Refit kNN with the k chosen by :func:`grid_search_cv` on the whole train split; score the test rows.

    The search result is one row per k, so reading the chosen k back is bounded.
    """
    best = grid_search_cv(spark, table_dir).where("best").select("k").first()["k"]
    rows = model_rows(spark, table_dir)
    return neighbors.knn_classify(rows.where("split = 'train'"), rows.where("split = 'test'"), "policy_id",
                                  "features", "label", int(best)).withColumn("k", F.lit(int(best)))
