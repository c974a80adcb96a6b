"""Elastic-net logistic text classifier: fitting, grid tuning, scoring, metrics.

MLlib does the fitting.  Features are standardised by the scaler stage (on
standard deviations; centring would only move the intercept), so the
coefficients are on standardised features and the estimator's own
standardisation is switched off.  EEE is the positive class (label 1.0).
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sylva.operators.features import fit_feature_stages

# The tuning grid: 10 penalties spaced evenly in log10 from 1e-5 to 1, and
# 10 mixtures from 0 (ridge) to 1 (lasso).
PENALTIES = [10.0 ** (-5.0 + 5.0 * i / 9.0) for i in range(10)]
MIXTURES = [j / 9.0 for j in range(10)]
GRID = [(p, m) for p in PENALTIES for m in MIXTURES]

POSITIVE = "EEE"
NEGATIVE = "other"
#: Far more optimiser steps than any grid point needs to converge.
MAX_ITER = 1000


def label_column(category: Column) -> Column:
    return F.when(category == POSITIVE, F.lit(1.0)).otherwise(F.lit(0.0))


def estimator(penalty: float, mixture: float, max_iter: int = MAX_ITER, tolerance: float = 1e-6) -> LogisticRegression:
    return LogisticRegression(
        featuresCol="features",
        labelCol="label",
        regParam=float(penalty),
        elasticNetParam=float(mixture),
        standardization=False,
        maxIter=max_iter,
        tol=tolerance,
        family="binomial",
    )


def fit_classifier(train: DataFrame, penalty: float, mixture: float, text_col: str = "combined_text") -> PipelineModel:
    """Fit tokens, vocabulary, TF-IDF, scaling and the classifier on ``train``.

    ``train`` needs ``rec_id``, ``text_col`` and ``category``.
    """
    data = train.withColumn("label", label_column(F.col("category")))
    stages, _ = fit_feature_stages(data, text_col=text_col)
    prepared = PipelineModel(stages).transform(data).select("features", "label").cache()
    lr = estimator(penalty, mixture).fit(prepared)
    prepared.unpersist()
    return PipelineModel([*stages, lr])


def score(model: PipelineModel, docs: DataFrame) -> DataFrame:
    """Add ``prob_eee`` and drop the model's working columns."""
    out = model.transform(docs)
    out = out.withColumn("prob_eee", vector_to_array(F.col("probability")).getItem(1))
    working = [c for c in out.columns if c.startswith("_") or c in ("features", "rawPrediction", "probability", "prediction")]
    return out.drop(*working)


def predicted(prob: Column, threshold: float = 0.5) -> Column:
    """'EEE' when the probability is above ``threshold``."""
    return F.when(prob > F.lit(threshold), F.lit(POSITIVE)).otherwise(F.lit(NEGATIVE))


def roc_auc(df: DataFrame, prob: str, label: str, groups: list[str], buckets: int = 64) -> DataFrame:
    """Exact ROC AUC per group, ties counted as one half.

    Rows are first reduced to distinct (group, probability) counts of
    positives and negatives.  The number of negatives below each value is
    a running sum over probability buckets (bucket offsets from a small
    table) plus a running sum inside each bucket, so no group is sorted in
    a single window partition.
    """
    counts = df.groupBy(*groups, prob).agg(
        F.sum(F.col(label)).alias("_pos"), F.sum(F.lit(1.0) - F.col(label)).alias("_neg")
    )
    counts = counts.withColumn("_b", F.least(F.floor(F.col(prob) * buckets), F.lit(buckets - 1)).cast("int"))
    per_bucket = counts.groupBy(*groups, "_b").agg(F.sum("_neg").alias("_bneg"))
    lower = Window.partitionBy(*groups).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(*groups, "_b", F.coalesce(F.sum("_bneg").over(lower), F.lit(0.0)).alias("_off"))
    inside = Window.partitionBy(*groups, "_b").orderBy(prob).rowsBetween(Window.unboundedPreceding, -1)
    below = counts.withColumn("_inb", F.coalesce(F.sum("_neg").over(inside), F.lit(0.0))).join(
        offsets, on=[*groups, "_b"], how="inner"
    )
    contrib = F.col("_pos") * (F.col("_off") + F.col("_inb") + F.lit(0.5) * F.col("_neg"))
    agg = below.groupBy(*groups).agg(
        F.sum(contrib).alias("_num"), F.sum("_pos").alias("_p"), F.sum("_neg").alias("_n")
    )
    return agg.select(
        *groups,
        F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_num") / (F.col("_p") * F.col("_n"))).alias("roc_auc"),
    )


def binary_metrics(df: DataFrame, prob: str, label: str, groups: list[str], threshold: float = 0.5) -> DataFrame:
    """Accuracy, kappa, sensitivity, specificity and ROC AUC per group.

    Predicted positive when ``prob > threshold``.  Ratios with a zero
    denominator are null.
    """
    pred = (F.col(prob) > F.lit(threshold)).cast("double")
    y = F.col(label)
    counts = df.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(y * pred).alias("tp"),
        F.sum((F.lit(1.0) - y) * pred).alias("fp"),
        F.sum(y * (F.lit(1.0) - pred)).alias("fn"),
        F.sum((F.lit(1.0) - y) * (F.lit(1.0) - pred)).alias("tn"),
    )
    n = F.col("n").cast("double")
    tp, fp, fn, tn = F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")
    acc = (tp + tn) / n
    pe = ((tp + fn) / n) * ((tp + fp) / n) + ((tn + fp) / n) * ((tn + fn) / n)
    metrics = counts.select(
        *groups,
        F.col("n").cast("bigint").alias("n"),
        acc.alias("accuracy"),
        F.when(pe != F.lit(1.0), (acc - pe) / (F.lit(1.0) - pe)).alias("kappa"),
        F.when(tp + fn > 0, tp / (tp + fn)).alias("sensitivity"),
        F.when(tn + fp > 0, tn / (tn + fp)).alias("specificity"),
    )
    if groups:
        return metrics.join(roc_auc(df, prob, label, groups), on=groups, how="left")
    keyed = df.withColumn("_all", F.lit(1))
    auc = roc_auc(keyed, prob, label, ["_all"]).drop("_all")
    return _one_row_join(metrics, auc)


def _one_row_join(a: DataFrame, b: DataFrame) -> DataFrame:
    """Attach the columns of single-row ``b`` to single-row ``a`` with an equi-join on a constant key."""
    return a.withColumn("_k", F.lit(1)).join(b.withColumn("_k", F.lit(1)), on="_k", how="left").drop("_k")
