"""Models: exact jobs against DuckDB brute force, learned models by held-out quality."""

import pytest
from pyspark.sql import functions as F

from stratum.plans import modelling as q

from .oracle import assert_same, duck

EXACT = [(q.model_rows, q.MODEL_ROWS_SQL), (q.naive_bayes_fit, q.NAIVE_BAYES_FIT_SQL),
         (q.naive_bayes_predict, q.NAIVE_BAYES_PREDICT_SQL), (q.confusion_matrix, q.CONFUSION_MATRIX_SQL),
         (q.knn_classify, q.KNN_CLASSIFY_SQL), (q.grid_search_cv, q.GRID_SEARCH_CV_SQL),
         (q.kde_naive_bayes, q.KDE_NAIVE_BAYES_SQL), (q.ols_fit, q.OLS_FIT_SQL),
         (q.horizon_forecast, q.HORIZON_FORECAST_SQL)]


@pytest.mark.parametrize("job,sql", EXACT, ids=[c[0].__name__ for c in EXACT])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, job, sql, which):
    table_dir = request.getfixturevalue(which)
    assert_same(job(spark, table_dir), duck(table_dir, sql), rel=1e-6)


def test_classifier_quality(spark, small_dir):
    acc = {r["model"]: r for r in q.classifier_comparison(spark, small_dir).collect()}
    assert acc["logistic"]["accuracy"] >= 0.9
    assert acc["linear_svm"]["accuracy"] >= 0.9
    assert len({r["n_test"] for r in acc.values()}) == 1


def test_logistic_probabilities(spark, small_dir):
    rows = q.logistic_classifier(spark, small_dir).collect()
    assert all(0.0 <= r["probability"] <= 1.0 for r in rows)
    assert all(r["prediction"] == (1 if r["probability"] >= 0.5 else 0) for r in rows)


def test_approx_knn_close_to_exact(spark, small_dir):
    exact = {r["policy_id"]: r for r in q.knn_classify(spark, small_dir).collect()}
    approx = {r["policy_id"]: r for r in q.approx_knn_classify(spark, small_dir).collect()}
    assert exact.keys() == approx.keys()
    same = sum(exact[k]["prediction"] == approx[k]["prediction"] for k in exact) / len(exact)
    assert same >= 0.95
    acc_e = sum(r["prediction"] == r["label"] for r in exact.values()) / len(exact)
    acc_a = sum(r["prediction"] == r["label"] for r in approx.values()) / len(approx)
    assert acc_a >= acc_e - 0.02


def test_kernel_svm_quality(spark, small_dir):
    rows = q.kernel_svm_classifier(spark, small_dir).collect()
    assert sum(r["prediction"] == r["label"] for r in rows) / len(rows) >= 0.85


def test_report_consistent(spark, small_dir):
    rep = {r["row_label"]: r for r in q.classification_report(spark, small_dir).collect()}
    cm = {(r["label"], r["prediction"]): r["n"] for r in q.confusion_matrix(spark, small_dir).collect()}
    total = sum(cm.values())
    assert rep["accuracy"]["support"] == total
    assert rep["accuracy"]["f1"] == pytest.approx((cm[(0, 0)] + cm[(1, 1)]) / total)
    p1 = cm[(1, 1)] / max(1, cm[(0, 1)] + cm[(1, 1)])
    assert rep["1"]["precision"] == pytest.approx(p1)


def test_naive_bayes_probabilities_sum_to_one(spark, small_dir):
    rows = q.naive_bayes_predict(spark, small_dir).select((F.col("prob_0") + F.col("prob_1")).alias("s")).collect()
    assert all(r["s"] == pytest.approx(1.0) for r in rows)
