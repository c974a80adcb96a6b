"""Cross-validated grid search of the elastic-net logistic classifier.

The feature steps of every fold are fitted on that fold's training rows, and
the resulting sparse features are stored once.  Most training sets are quota
samples and reviewed records, small enough for one task to hold a fold.  Such
sets are fitted inside tasks, one for every fold and mixture, and no
optimiser step needs a Spark job or sends anything to the driver.

Sets with a larger fold stay distributed, and MLlib fits each grid point,
several at a time.  All folds of a grid point are then one fit: each fold has
a block of the features to itself, its rows are zero elsewhere, and its
weights make every fold count alike.  With the penalty divided by the number
of folds, the joint objective is the mean of the folds' own objectives, so
each block gets the coefficients of a separate fit.  A fold's intercept is
the coefficient of a large constant in its block, which leaves it practically
without penalty.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sylva.operators.elastic_net import SparseRows, fit_path
from sylva.operators.features import fit_feature_stages
from sylva.operators.model import GRID, MAX_ITER, binary_metrics, estimator, label_column
from sylva.session import materialise, ship_package

#: Largest number of feature values in a fold that one task fits: about 50 MB.
TASK_VALUES = 4_000_000
#: Grid points that MLlib fits at a time; each mostly waits for its jobs to be scheduled.
PARALLEL_FITS = 16
ROWS_PER_TASK = 20_000
CONSTANT = 1000.0
#: A fit ends when a step improves its objective by less than this share.
TOLERANCE = 1e-4

RESULT = ["penalty", "mixture", "mean_roc_auc", "mean_accuracy", "mean_sensitivity", "mean_specificity", "is_best"]


def _union(parts: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def fold_features(sets: list[DataFrame], text_col: str = "combined_text") -> tuple[DataFrame, list[int]]:
    """Labels and features of the training and held-out rows of every fold of every set, and each fold's number of features.

    Each fold has features of its own: columns ``set``, ``fold``, ``block``
    (the fold's place in the list), ``held``, ``label``, ``weight`` and
    ``features``, the fields of a sparse vector.  A training row weighs one
    over the number of training rows of its fold.
    """
    labelled = [rows.withColumn("label", label_column(F.col("category"))) for rows in sets]
    folds = [(k, r["fold"], r["n"]) for k, rows in enumerate(sets) for r in rows.groupBy("fold").agg(F.count("*").alias("n")).orderBy("fold").collect()]
    totals = {k: sum(n for i, _, n in folds if i == k) for k, _, _ in folds}
    with ThreadPoolExecutor(max(1, len(folds))) as pool:
        fitted = list(pool.map(lambda f: fit_feature_stages(labelled[f[0]].where(F.col("fold") != f[1]), text_col=text_col), folds))
    parts = []
    for block, ((k, fold, held), (stages, _)) in enumerate(zip(folds, fitted)):
        rows = PipelineModel(stages).transform(labelled[k])
        weight = F.lit(1.0 / max(1, totals[k] - held))
        parts.append(
            rows.select(
                F.lit(k).alias("set"), F.lit(fold).alias("fold"), F.lit(block).alias("block"), (F.col("fold") == fold).alias("held"),
                "label", weight.alias("weight"), F.unwrap_udt("features").alias("features"),
            )
        )
    return materialise(_union(parts)), [len(terms) for _, terms in fitted]


def _in_blocks(rows: DataFrame, sizes: list[int]) -> DataFrame:
    """``rows`` with ``features`` as vectors in which every fold has a block to itself, led by its constant."""
    starts = np.cumsum([0, *(size + 1 for size in sizes)]).tolist()

    def place(block, indices, values):
        places = np.append(starts[block], np.array(indices, int) + starts[block] + 1)
        return Vectors.sparse(starts[-1], places, np.append(CONSTANT, values))

    return rows.withColumn("features", F.udf(place, VectorUDT())("block", "features.indices", "features.values"))


def _scores_in_tasks(rows: DataFrame, grid: list[tuple[float, float]], max_iter: int) -> DataFrame:
    """The result of ``held_out_scores``, each fold and mixture fitted by one task for all penalties."""
    ship_package(rows.sparkSession)
    tolerance = TOLERANCE
    by_penalty = sorted(range(len(grid)), key=lambda point: -grid[point][0])

    def fit(key: tuple, fold: pd.DataFrame) -> pd.DataFrame:
        points = [point for point in by_penalty if grid[point][1] == key[2]]
        places, columns = np.unique(np.concatenate(fold["indices"].to_list()), return_inverse=True)
        values, sizes = np.concatenate(fold["values"].to_list()), fold["indices"].map(len).to_numpy()
        held = fold["held"].to_numpy()
        of_held = np.repeat(held, sizes)
        train, test = (SparseRows(columns[at], values[at], sizes[of]) for at, of in ((~of_held, ~held), (of_held, held)))
        labels, weights = fold["label"].to_numpy(), fold["weight"].to_numpy()
        path = fit_path(train, labels[~held], weights[~held], len(places), [grid[p][0] for p in points], key[2], max_iter, tolerance)
        probs = [0.5 * (1 + np.tanh(test.times(coefficients) / 2)) for coefficients in path]
        found = {"grid": np.repeat(points, held.sum()), "set": key[0], "fold": key[1], "label": np.tile(labels[held], len(points))}
        return pd.DataFrame({**found, "prob": np.concatenate(probs)})

    mixtures = F.explode(F.lit(sorted({mixture for _, mixture in grid}))).alias("mixture")
    # the intercept comes first in every row, as a feature of its own
    indices, values = F.concat(F.array(F.lit(-1)), "features.indices"), F.concat(F.array(F.lit(1.0)), "features.values")
    entries = rows.select("set", "fold", "held", "label", "weight", indices.alias("indices"), values.alias("values"), mixtures)
    # one task per group: without a number of its own, the exchange would put all of a small set into one task
    spread = entries.repartition(len(grid), "set", "fold", "mixture")
    return spread.groupBy("set", "fold", "mixture").applyInPandas(fit, "grid int, set int, fold int, label double, prob double")


def held_out_scores(
    sets: list[DataFrame], grid: list[tuple[float, float]] = GRID, text_col: str = "combined_text", max_iter: int = MAX_ITER
) -> DataFrame:
    """Probability of every held-out row at every grid point: ``grid``, ``set``, ``fold``, ``label`` and ``prob``."""
    rows, widths = fold_features(sets, text_col)
    sizes = rows.groupBy("set", "fold").agg(F.sum(1 + F.size("features.indices")).alias("n"))
    if (sizes.agg(F.max("n")).first()[0] or 0) <= TASK_VALUES:
        return materialise(_scores_in_tasks(rows, grid, max_iter))
    parts = 1 + rows.count() // ROWS_PER_TASK
    rows = _in_blocks(rows, widths)
    train = rows.where(~F.col("held")).select("label", "weight", "features").coalesce(parts).persist(StorageLevel.MEMORY_AND_DISK)
    held = rows.where("held").select("set", "fold", "label", "features").coalesce(parts).persist(StorageLevel.MEMORY_AND_DISK)

    def scored(point: int) -> DataFrame:
        penalty, mixture = grid[point]
        model = estimator(penalty / len(widths), mixture, max_iter, TOLERANCE).setFitIntercept(False).setWeightCol("weight").fit(train)
        prob = vector_to_array("probability")[1].alias("prob")
        return model.transform(held).select(F.lit(point).alias("grid"), "set", "fold", "label", prob)

    with ThreadPoolExecutor(PARALLEL_FITS) as pool:
        scores = materialise(_union(pool.map(scored, range(len(grid)))))
    train.unpersist()
    held.unpersist()
    return scores


def tune_sets(
    sets: list[DataFrame], grid: list[tuple[float, float]] = GRID, text_col: str = "combined_text", max_iter: int = MAX_ITER
) -> DataFrame:
    """Mean held-out metrics of every grid point for each training set, numbered in ``set``, and the best point.

    ``error`` is the standard error of the mean ROC AUC over the folds.  Every set has ``rec_id``, ``category``, ``fold`` and ``text_col``.  The
    best point has the highest mean ROC AUC; ties go to the larger penalty,
    then the smaller mixture.  Folds that hold out a single class have no AUC
    and don't count for it.
    """
    spark = sets[0].sparkSession
    per_fold = binary_metrics(held_out_scores(sets, grid, text_col, max_iter), "prob", "label", ["grid", "set", "fold"])
    names = ["roc_auc", "accuracy", "sensitivity", "specificity"]
    error = F.stddev("roc_auc") / F.sqrt(F.count("roc_auc"))
    summary = per_fold.groupBy("grid", "set").agg(*[F.avg(name).alias(f"mean_{name}") for name in names], error.alias("error"))
    points = spark.createDataFrame([(i, p, m) for i, (p, m) in enumerate(grid)], "grid int, penalty double, mixture double")
    # a set has as many rows as the grid has points
    best = Window.partitionBy("set").orderBy(F.col("mean_roc_auc").desc_nulls_last(), F.col("penalty").desc(), F.col("mixture"))
    return points.join(summary, "grid").withColumn("is_best", F.row_number().over(best) == 1).select("set", *RESULT, "error")


def tune(folds: DataFrame, grid: list[tuple[float, float]] = GRID, text_col: str = "combined_text", max_iter: int = MAX_ITER) -> DataFrame:
    """The result of ``tune_sets`` for one training set."""
    return tune_sets([folds], grid, text_col, max_iter).select(RESULT)


def simplest_near_best(points: DataFrame) -> tuple[float, float] | None:
    """Penalty and mixture of the simplest model that the folds can't tell from the best one; None without any AUC.

    ``points`` is the search of one training set.  A model is near the best
    if its mean ROC AUC is within one standard error, for which the median
    over the grid stands, as that of one point is uncertain with few folds.
    The simplest model has the largest penalty, then the largest mixture.
    """
    known = points.where("mean_roc_auc is not null")
    best, error = known.agg(F.max("mean_roc_auc"), F.coalesce(F.median("error"), F.lit(0.0))).first()
    row = known.where(F.col("mean_roc_auc") >= F.lit(best) - F.lit(error)).orderBy(F.desc("penalty"), F.desc("mixture")).first()
    return row and (row["penalty"], row["mixture"])
