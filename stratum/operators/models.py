"""Regression and classification.

Gaussian naive Bayes, kernel-density naive Bayes, kNN and least squares are
written with DataFrame operations (the fitted models are a few rows);
logistic regression uses MLlib.  Every scorer returns one row per scored row,
so the quality reports are plain aggregations.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Bucketizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import normalized_text, present
from ..session import stored
from . import blocks
from .clean import with_stats
from .likelihoods import LOG_SQRT_2PI, KernelDensity, naive_bayes_by_feature
from .neighbors import arrays, fold_hits, matrix

ID_RANGES = 256  # ranges of ids that rows are ranked in


def labelled_rows(df: DataFrame, id_col: str, feature_cols: Sequence[str], label_col: str,
                  positive: str = "yes", negative: str = "no", test_every: int = 5) -> DataFrame:
    """Feature rows with a 0/1 label and a fixed split (test when id is divisible by ``test_every``).

    Rows with a missing feature (NULL or NaN) or a label word other than the
    two given (after trimming and lower-casing) are dropped; each id is kept once.
    """
    lab = normalized_text(label_col)
    kept = df.where(lab.isin(positive, negative))
    for c in feature_cols:
        kept = kept.where(present(F.col(c).cast("double")))
    kept = kept.dropDuplicates([id_col])
    return kept.select(
        id_col, F.array(*[F.col(c).cast("double") for c in feature_cols]).alias("features"),
        F.when(lab == positive, 1).otherwise(0).cast("int").alias("label"),
        F.when(F.col(id_col) % test_every == 0, "test").otherwise("train").alias("split"))


# --- Gaussian naive Bayes

def naive_bayes_fit(train: DataFrame, feature_names: Sequence[str], label: str = "label",
                    features: str = "features") -> DataFrame:
    """Class priors and a normal (mean, population deviation) per class and feature."""
    total = train.agg(F.count(F.lit(1)).alias("_total"))
    long = train.select(label, F.posexplode(features).alias("feature_index", "_x"))
    fit = long.groupBy(label, "feature_index").agg(F.count(F.lit(1)).alias("n"), F.avg("_x").alias("mean"),
                                                   F.stddev_pop("_x").alias("std"))
    names = F.element_at(F.array(*[F.lit(n) for n in feature_names]), F.col("feature_index") + 1)
    return with_stats(fit, total).select(F.col(label).cast("int").alias("label"), F.col("feature_index").cast("int"),
                                         names.alias("feature"), "n", (F.col("n") / F.col("_total")).alias("prior"),
                                         "mean", "std")


def _model_row(model: DataFrame, labels: Sequence[int]) -> DataFrame:
    """The fitted model as one row: prior, mean array and std array per label."""
    aggs = []
    for c in labels:
        mine = F.col("label") == c
        aggs.append(F.max(F.when(mine, F.col("prior"))).alias(f"_prior{c}"))
        aggs.append(F.array_sort(F.collect_list(F.when(mine, F.struct("feature_index", "mean", "std")))).alias(f"_p{c}"))
    return model.agg(*aggs)


def naive_bayes_predict(model: DataFrame, rows: DataFrame, id_col: str, features: str = "features",
                        labels: Sequence[int] = (0, 1)) -> DataFrame:
    """Normalised class probabilities and the most probable class (the first label on a tie).

    The model (labels x features rows) is folded into one row and broadcast,
    so scoring is a map over the rows with no shuffle.
    """
    scored = with_stats(rows, _model_row(model, labels))
    for c in labels:
        logpdf = (f"aggregate(transform(_p{c}, (p, i) -> -ln(p.std) - {LOG_SQRT_2PI!r}"
                  f" - pow((element_at({features}, i + 1) - p.mean) / p.std, 2) / 2), 0D, (a, x) -> a + x)")
        scored = scored.withColumn(f"_s{c}", F.log(F.col(f"_prior{c}")) + F.expr(logpdf))
    s = [F.col(f"_s{c}") for c in labels]
    top = F.greatest(*s)
    lse = top + F.log(sum((F.exp(x - top) for x in s), F.lit(0.0)))
    out = scored
    for c in labels:
        out = out.withColumn(f"prob_{c}", F.exp(F.col(f"_s{c}") - lse))
    pred = F.lit(labels[0])
    best = F.col(f"prob_{labels[0]}")
    for c in labels[1:]:
        pred = F.when(F.col(f"prob_{c}") > best, F.lit(c)).otherwise(pred)
        best = F.greatest(best, F.col(f"prob_{c}"))
    return out.select(id_col, "label", *[f"prob_{c}" for c in labels], pred.cast("int").alias("prediction"))


# --- kernel density naive Bayes

def kde_naive_bayes(train: DataFrame, test: DataFrame, id_col: str, bandwidth: float = 1.0) -> DataFrame:
    """Naive Bayes with Gaussian kernel density likelihoods on train-z-scored features."""
    width = len(train.select("features").first()[0])
    return naive_bayes_by_feature(train, test, id_col, [KernelDensity(bandwidth)] * width)


# --- linear models

def _as_vectors(df: DataFrame, features: str = "features") -> DataFrame:
    return df.withColumn("_vec", array_to_vector(features)).withColumn("_label", F.col("label").cast("double"))


def logistic(train: DataFrame, test: DataFrame, id_col: str, c: float = 1.0) -> DataFrame:
    """L2-penalised logistic regression on unscaled features: 0.5 |w|^2 + C * total log loss.

    MLlib minimises mean loss + regParam/2 |w|^2, so regParam = 1 / (C n).
    """
    data = _as_vectors(train).select("_vec", "_label").cache()
    n = data.count()
    lr = LogisticRegression(featuresCol="_vec", labelCol="_label", regParam=1.0 / (c * n), elasticNetParam=0.0,
                            standardization=False, maxIter=300, tol=1e-7)
    model = lr.fit(data)
    data.unpersist()
    scored = model.transform(_as_vectors(test))
    prob = vector_to_array("probability")[1]
    return scored.select(id_col, "label", prob.alias("probability"),
                         F.when(prob >= 0.5, 1).otherwise(0).cast("int").alias("prediction"))


START_ROWS = 16_384  # rows, at most about so many, whose own best weights the search over all rows starts from
#: The corner of the hinge loss is rounded over these widths, one after the other: for those few rows, and for all.
START_WIDTHS, WIDTHS = (2.0,), (0.5, 0.1, 0.03, 0.01)
#: Newton steps tried at once, as (damping, length): the curvature of a rounded corner holds near it only.
STEPS = [(damping, length) for damping in (1e-9, 1e-5, 1e-4, 1e-3, 1e-2, 1e-1, 1.0, 10.0) for length in (1.0, 0.3)]

CACHED_ROWS = 512  # rows whose mapped features stay in a core's cache while they are summed up

Mapped = Callable[[np.ndarray], np.ndarray]


def _hinge_sums(x: np.ndarray, y: np.ndarray, tries: np.ndarray, width: float) -> np.ndarray:
    """Summed over the rows: the rounded hinge loss with each of the weights ``tries``, its gradient and curvature at the first."""
    slack = 1 - y[:, None] * (x @ tries.T)
    loss = np.where(slack > width, slack - width / 2, np.maximum(slack, 0) ** 2 / (2 * width)).sum(axis=0)
    near = x[(slack[:, 0] > 0) & (slack[:, 0] < width)]
    return np.concatenate([loss, -(np.clip(slack[:, 0] / width, 0, 1) * y) @ x, (near.T @ near / width).ravel()])


def _lowest(sums: Callable[[np.ndarray, float], np.ndarray], weights: np.ndarray, n: int, penalty: np.ndarray, width: float,
            least: float = 1e-2) -> np.ndarray:
    """Weights from which no step lowers the mean loss and penalty by more than the share ``least``."""
    def looked_at(tries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        loss, gradient, curvature = np.split(sums(tries, width) / n, [len(tries), len(tries) + len(penalty)])
        return loss + (tries * tries) @ penalty / 2, gradient + penalty * tries[0], curvature.reshape(len(penalty), -1) + np.diag(penalty)

    (loss,), gradient, curvature = looked_at(weights[None])
    steps = list(STEPS)
    while True:
        scale = max(np.trace(curvature) / len(weights), 1e-12) * np.eye(len(weights))
        tries = np.stack([weights - length * np.linalg.solve(curvature + damping * scale, gradient) for damping, length in steps])
        losses, gradient, curvature = looked_at(tries)
        best = int(np.argmin(losses))
        if losses[best] >= loss * (1 - least):
            return tries[best] if losses[best] < loss else weights
        weights, loss = tries[best], losses[best]
        if best:
            _, gradient, curvature = looked_at(weights[None])
            steps.insert(0, steps.pop(best))  # likely the best again, and then its gradient is at hand


def fit_hinge(train: DataFrame, id_col: str, features: str, c: float, mapped: Mapped) -> Mapped:
    """The decision function of a soft-margin classifier (hinge loss) on standardised ``mapped`` features.

    It minimises |w|^2 / 2 + C * total hinge loss by Newton's method.  A step is a pass or two over
    the rows, in which tasks map features and return sums only; the number of steps does not grow with the rows.
    """
    tasks = 4 * int(train.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    rows = stored(train.select(F.col(id_col).alias("id"), F.col(features).alias("features"), "label").repartition(tasks, "id"), "train")
    n = rows.count()

    def signs(part: pa.Table) -> np.ndarray:
        return np.where(part["label"].to_numpy() == 1, 1.0, -1.0)

    def summed(of: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = 0.0
            for part in (pa.table(batch) for batch in batches):
                x, y = matrix(part), signs(part)
                for at in range(0, len(x), CACHED_ROWS):
                    total = total + of(mapped(x[at:at + CACHED_ROWS]), y[at:at + CACHED_ROWS])
            if np.ndim(total):
                yield pa.RecordBatch.from_arrays([arrays(total[None])], ["sums"])
        sums = rows.select("features", "label").mapInArrow(run, "sums array<double>")
        return sums.agg(Summarizer.sum(array_to_vector("sums"))).first()[0].toArray()

    some = rows.where(F.pmod(F.xxhash64("id"), F.lit(n)) < START_ROWS).orderBy("id").toArrow()
    start, start_signs = mapped(matrix(some)), signs(some)
    middle = np.median(start, axis=0)  # squares of values far from 0 would lose their digits
    mean, square = summed(lambda x, y: np.stack([x - middle, (x - middle) ** 2]).sum(axis=1).ravel()).reshape(2, -1) / n
    spread = np.sqrt(np.maximum(square - mean * mean, 0))
    spread[spread == 0] = np.inf  # a constant feature tells nothing

    def scaled(x: np.ndarray) -> np.ndarray:
        return np.column_stack([(x - middle - mean) / spread, np.ones(len(x))])

    def penalty(rows_fitted: int) -> np.ndarray:
        return np.append(np.full(len(mean), 1 / (c * rows_fitted)), 0.0)  # the intercept is free

    weights, start = np.zeros(len(mean) + 1), scaled(start)
    for width in START_WIDTHS:
        weights = _lowest(lambda tries, width: _hinge_sums(start, start_signs, tries, width), weights, len(start), penalty(len(start)), width)
    for width in WIDTHS:
        weights = _lowest(lambda tries, width: summed(lambda x, y: _hinge_sums(scaled(x), y, tries, width)), weights, n, penalty(n), width)
    return lambda x: scaled(mapped(x)) @ weights


def linear_svm(train: DataFrame, test: DataFrame, id_col: str, c: float = 1.0, features: str = "features",
               extra: Sequence[str] = (), mapped: Mapped = lambda x: x) -> DataFrame:
    """Soft-margin linear SVM (hinge loss) on standardised features, or on what ``mapped`` makes of a matrix of them."""
    decide = fit_hinge(train, id_col, features, c, mapped)

    @F.arrow_udf("double")
    def margin(x: pa.Array) -> pa.Array:
        return pa.array(decide(matrix(pa.table({"features": x}))) if len(x) else [], pa.float64())
    return test.select(id_col, "label", *extra, margin(features).alias("margin")) \
        .withColumn("prediction", F.when(F.col("margin") > 0, 1).otherwise(0).cast("int"))


def kernel_maps(train: DataFrame, kernels: Sequence[str], landmarks: int = 200, seed: int = 42) -> dict[str, Mapped]:
    """For each of ``kernels``, a function from a matrix of features to a matrix of kernel features.

    A linear model on these approximates the kernel (Nystroem features).
    Features are z-scored; ``gamma = 1 / (d * Var X)`` (which is ``1/d`` after
    scaling).  A seeded sample of ``landmarks`` train rows gives
    K(x, L) K(L, L)^(-1/2); non-positive eigenvalues are dropped.  Kernels: linear
    (the scaled features themselves), rbf, poly (cubic) and sigmoid.
    """
    dims = len(train.select("features").first()[0])
    moments = train.agg(*(f(F.col("features")[j]) for j in range(dims) for f in (F.avg, F.stddev_pop))).first()
    mean, std = np.array(moments[::2]), np.array([s or 1.0 for s in moments[1::2]])
    chosen = train.orderBy(F.xxhash64("features", F.lit(seed)), "features").limit(landmarks).select("features").collect()
    lm = (np.array([r[0] for r in chosen], dtype=float) - mean) / std
    gamma = 1.0 / dims
    kernel_of = {"rbf": lambda a, b: np.exp(2 * gamma * a @ b.T - gamma * (a * a).sum(axis=1)[:, None] - gamma * (b * b).sum(axis=1)), "poly": lambda a, b: (gamma * a @ b.T) ** 3,
                 "sigmoid": lambda a, b: np.tanh(gamma * a @ b.T)}

    def mapped(kernel: str) -> Mapped:
        if kernel == "linear":
            return lambda x: (x - mean) / std
        vals, vecs = np.linalg.eigh(kernel_of[kernel](lm, lm))
        keep = vals > 1e-10 * max(vals.max(), 1e-300)
        proj = vecs[:, keep] / np.sqrt(vals[keep])
        return lambda x: kernel_of[kernel]((x - mean) / std, lm) @ proj
    return {kernel: mapped(kernel) for kernel in kernels}


def kernel_features(train: DataFrame, kernels: Sequence[str], landmarks: int = 200, seed: int = 42) -> Callable[[DataFrame], DataFrame]:
    """A function that adds an array column of :func:`kernel_maps`, named like the kernel, for each of ``kernels``."""
    def column(mapped: Mapped):
        @F.pandas_udf("array<double>")
        def of(x: pd.Series) -> pd.Series:
            return pd.Series(list(mapped(blocks.matrix(x))))
        return of("features")

    columns = {kernel: column(mapped) for kernel, mapped in kernel_maps(train, kernels, landmarks, seed).items()}
    return lambda df: df.withColumns(columns)


def kernel_svm(train: DataFrame, test: DataFrame, id_col: str, kernel: str = "rbf", landmarks: int = 200,
               seed: int = 42, c: float = 1.0) -> DataFrame:
    """Kernel SVM approximated by a linear SVM on :func:`kernel_maps`; kernel features are made where they are summed up, never stored."""
    train = stored(train, "train")
    return linear_svm(train, test, id_col, c, mapped=kernel_maps(train, [kernel], landmarks, seed)[kernel]) \
        .withColumn("kernel", F.lit(kernel)).select(id_col, "label", "kernel", "margin", "prediction")


def svm_kernel_search(train: DataFrame, id_col: str, kernels: Sequence[str], folds: int = 6, c: float = 1.0,
                      landmarks: int = 32, seed: int = 42, rounds: int = 10) -> DataFrame:
    """Cross-validated accuracy of the SVM with each kernel; ``best`` marks the highest, the first of equals.

    The folds are :func:`stratified_folds`.  The models of all kernels and folds are fitted at once, with
    squared hinge loss by Newton's method: each round is one pass over the rows, in which a row adds to the
    sums of every model that it trains and violates the margin of.
    """
    rows = stored(kernel_features(train, kernels, landmarks, seed)(stratified_folds(train, id_col, folds)).select("fold", "label", *kernels))
    weights: dict[str, np.ndarray] = {}

    def margins(pdf: pd.DataFrame, kernel: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        x = np.column_stack([blocks.matrix(pdf[kernel]), np.ones(len(pdf))])
        y = np.where(pdf["label"] == 1, 1.0, -1.0)
        return x, y, y[:, None] * (x @ weights[kernel].T) if kernel in weights else np.zeros((len(x), folds))

    def model_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for kernel in kernels:
                x, y, margin = margins(pdf, kernel)
                near = [x[(margin[:, fold] < 1) & (pdf["fold"] != fold)] for fold in range(folds)]
                signed = [(x * y[:, None])[(margin[:, fold] < 1) & (pdf["fold"] != fold)].sum(0) for fold in range(folds)]
                sums = np.stack([np.vstack([part.T @ part, total]) for part, total in zip(near, signed, strict=True)])
                yield pd.DataFrame({"kernel": [kernel], "sums": [sums.ravel()]})

    def hits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for kernel in kernels:
                held_out = margins(pdf, kernel)[2][np.arange(len(pdf)), pdf["fold"]]
                yield pd.DataFrame({"kernel": kernel, "fold": pdf["fold"], "hit": (held_out > 0).astype(float)})

    for _ in range(rounds):
        sums = rows.mapInPandas(model_sums, "kernel string, sums array<double>").groupBy("kernel").agg(
            Summarizer.sum(array_to_vector("sums")).alias("sums"))
        for kernel, total in sums.collect():
            width = math.isqrt(len(total) // folds)
            of_folds = total.toArray().reshape(folds, width + 1, width)
            weights[kernel] = np.stack([np.linalg.solve(of[:-1] + np.eye(width) / (2 * c), of[-1]) for of in of_folds])
    by_fold = rows.mapInPandas(hits, "kernel string, fold int, hit double").groupBy("kernel", "fold").agg(F.avg("hit").alias("accuracy"))
    found = by_fold.groupBy("kernel").agg(F.avg("accuracy").alias("mean_accuracy"))
    place = F.array_position(F.lit(list(kernels)), F.col("kernel"))
    best = F.row_number().over(Window.orderBy(F.desc("mean_accuracy"), place)) == 1  # one row per kernel
    return found.select("kernel", "mean_accuracy", best.alias("best"))


# --- quality reports

def confusion_matrix(scored: DataFrame, labels: Sequence[int] = (0, 1)) -> DataFrame:
    """Counts of (label, prediction) over the full label grid, zeros included."""
    counts = scored.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("n"))
    grid = [(a, b) for a in labels for b in labels]
    spark = scored.sparkSession
    cells = spark.createDataFrame(grid, "label int, prediction int")
    return cells.join(counts, ["label", "prediction"], "left").select(
        "label", "prediction", F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def classification_report(scored: DataFrame, labels: Sequence[int] = (0, 1)) -> DataFrame:
    """Precision, recall, F1 and support per class; accuracy; macro and weighted averages."""
    cm = confusion_matrix(scored, labels)
    aggs = [F.sum("n").alias("_total"), F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n"))).alias("_correct")]
    for c in labels:
        aggs += [F.sum(F.when((F.col("label") == c) & (F.col("prediction") == c), F.col("n"))).alias(f"_tp{c}"),
                 F.sum(F.when(F.col("prediction") == c, F.col("n"))).alias(f"_pp{c}"),
                 F.sum(F.when(F.col("label") == c, F.col("n"))).alias(f"_ap{c}")]
    t = cm.agg(*aggs)
    z = F.lit(0.0)
    rows = []
    for c in labels:
        p = F.coalesce(F.try_divide(F.col(f"_tp{c}").cast("double"), F.col(f"_pp{c}")), z)
        r = F.coalesce(F.try_divide(F.col(f"_tp{c}").cast("double"), F.col(f"_ap{c}")), z)
        f1 = F.coalesce(F.try_divide(2 * p * r, p + r), z)
        rows.append(F.struct(F.lit(str(c)).alias("row_label"), p.alias("precision"), r.alias("recall"), f1.alias("f1"),
                             F.col(f"_ap{c}").cast("long").alias("support")))
    acc = F.coalesce(F.try_divide(F.col("_correct").cast("double"), F.col("_total")), z)
    rows.append(F.struct(F.lit("accuracy").alias("row_label"), acc.alias("precision"), acc.alias("recall"),
                         acc.alias("f1"), F.col("_total").cast("long").alias("support")))
    per = t.select(F.array(*rows).alias("_rows"), "_total").select(F.explode("_rows").alias("r"), "_total").select("r.*", "_total")
    classes = per.where(F.col("row_label").isin(*[str(c) for c in labels]))
    macro = classes.agg(F.lit("macro avg").alias("row_label"), F.avg("precision").alias("precision"),
                        F.avg("recall").alias("recall"), F.avg("f1").alias("f1"), F.first("_total").cast("long").alias("support"))
    wsum = lambda c: F.coalesce(F.try_divide(F.sum(F.col(c) * F.col("support")), F.sum("support")), z)
    weighted = classes.agg(F.lit("weighted avg").alias("row_label"), wsum("precision").alias("precision"),
                           wsum("recall").alias("recall"), wsum("f1").alias("f1"), F.first("_total").cast("long").alias("support"))
    return per.drop("_total").unionByName(macro).unionByName(weighted)


def accuracy(scored: DataFrame, model: str) -> DataFrame:
    return scored.agg(F.lit(model).alias("model"), F.count(F.lit(1)).alias("n_test"),
                      F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"))


# --- model selection

def stratified_folds(train: DataFrame, id_col: str, folds: int = 6) -> DataFrame:
    """Unshuffled stratified folds: within each label, rows by id, the i-th goes to fold i mod ``folds``.

    Ids are cut into ranges of about equal size and counted in each, so a large
    class is not sorted in one task.
    """
    rows = stored(train.withColumn("_v", F.col(id_col).cast("double")).where(present(F.col("_v")) & F.col("label").isNotNull()), "train")
    limits = rows.approxQuantile("_v", [i / ID_RANGES for i in range(1, ID_RANGES)], 0.1 / ID_RANGES)
    ranges = Bucketizer(splits=sorted({-math.inf, *limits, math.inf}), inputCol="_v", outputCol="_range").transform(rows)
    before = Window.partitionBy("label").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy("label", "_range").agg(F.count(F.lit(1)).alias("_n")) \
        .select("label", "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    place = F.rank().over(Window.partitionBy("label", "_range").orderBy("_v")) - 1
    return ranges.withColumn("_place", place).join(F.broadcast(starts), ["label", "_range"]) \
        .withColumn("fold", ((F.col("_start") + F.col("_place")) % folds).cast("int")).drop("_v", "_range", "_place", "_start")


def knn_grid_search(train: DataFrame, id_col: str, ks: Sequence[int], folds: int = 6) -> DataFrame:
    """Cross-validated accuracy of kNN for every k; one neighbour search at the largest k serves all."""
    rows = stored(stratified_folds(train, id_col, folds), "folds")
    per_fold = fold_hits(rows, id_col, "features", "label", ks, "fold").where("n > 0").withColumn("_acc", F.col("hits") / F.col("n"))
    mean = per_fold.groupBy("k").agg(F.avg("_acc").alias("mean_accuracy"))
    best = F.row_number().over(Window.orderBy(F.col("mean_accuracy").desc(), F.col("k").asc())) == 1
    return mean.select(F.col("k").cast("int"), "mean_accuracy", best.alias("best"))


# --- least squares

def ols(df: DataFrame, x: str, y: str, by: Sequence[str]) -> DataFrame:
    """Slope, intercept and R^2 of y on x per group (slope and intercept NULL when x is constant)."""
    data = df.where(present(F.col(x).cast("double")) & present(F.col(y).cast("double")))
    agg = data.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.covar_pop(x, y).alias("_cxy"),
                                F.var_pop(x).alias("_vx"), F.var_pop(y).alias("_vy"), F.avg(x).alias("_mx"),
                                F.avg(y).alias("_my"))
    slope = F.when(F.col("_vx") > 0, F.col("_cxy") / F.col("_vx"))
    intercept = F.col("_my") - slope * F.col("_mx")
    r2 = F.when((F.col("_vx") > 0) & (F.col("_vy") > 0), F.col("_cxy") * F.col("_cxy") / (F.col("_vx") * F.col("_vy")))
    return agg.select(*by, "n", slope.alias("slope"), intercept.alias("intercept"), r2.alias("r2"))


def horizon_forecast(series: DataFrame, time: str, value: str, horizon: int = 14) -> DataFrame:
    """Regress each row's value ``horizon`` rows ahead on its own value; predict for the last rows.

    ``series`` has one row per time point (a daily series), so ordering it
    in one window touches one row per day, not the underlying events.
    """
    w = Window.orderBy(time)
    pos = series.withColumn("_pos", F.row_number().over(w)).withColumn("_last", F.max("_pos").over(Window.partitionBy()))
    ahead = pos.select((F.col("_pos") - horizon).alias("_pos"), F.col(value).alias("_y"))
    pairs = pos.join(ahead, "_pos")
    fit = pairs.agg(F.covar_pop(value, "_y").alias("_c"), F.var_pop(value).alias("_v"), F.avg(value).alias("_mx"),
                    F.avg("_y").alias("_my"))
    fit = fit.select(F.when(F.col("_v") > 0, F.col("_c") / F.col("_v")).alias("slope"), "_mx", "_my") \
        .withColumn("intercept", F.col("_my") - F.col("slope") * F.col("_mx")).select("slope", "intercept")
    tail = pos.where(F.col("_pos") > F.col("_last") - horizon)
    return with_stats(tail, fit).select(time, F.col(value).alias("value"),
                                        (F.col("intercept") + F.col("slope") * F.col(value)).alias("predicted"),
                                        "slope", "intercept")
