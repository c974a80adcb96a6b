"""Training, tuning, saving and applying the text classifier.

Trained artefacts live in a model store below the shared work folder
(``spark.checkpoint.dir``): the tuning table, the fitted pipeline (feature
stages plus classifier, in standard ML persistence) and a dated metadata
row.  The metadata row is written last and marks a complete model; later
jobs load the store instead of training again.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sylva.functions.text import combine_text
from sylva.operators import model as ml
from sylva.operators import sampling as sampler
from sylva.operators import tuning
from sylva.operators.reports import class_summary
from sylva.plans import cleaning, sampling
from sylva.session import input_snapshot, materialise, move_into_place, qualified_path, workspace_path
from sylva.sources.tables import table_path

STORE_FORMAT = "3"

METADATA_SCHEMA = (
    "model_id string, trained_at timestamp, n_train bigint, n_test bigint, n_train_eee bigint, "
    "n_train_other bigint, vocabulary_size int, penalty double, mixture double, test_accuracy double, "
    "test_roc_auc double, test_sensitivity double, test_specificity double"
)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


SEED_TABLES = ["theses", "institutions", "lexicon"]


def store_path(
    spark: SparkSession, tables_dir: str, seed: int, name: str = "seed", reads: list[str] = SEED_TABLES, more: list[str] = ()
) -> str:
    """Model store folder of one training set kind, seed and state of the tables that it ``reads`` and of ``more`` paths."""
    paths = [*(table_path(tables_dir, table) for table in reads), *more]
    state = input_snapshot(spark, [qualified_path(spark, path) for path in paths])
    digest = hashlib.sha1(state.encode()).hexdigest()[:16]
    return workspace_path(spark, "models", f"{name}-{digest}-s{seed}-v{STORE_FORMAT}")


def stored_table(spark: SparkSession, path: str, build) -> DataFrame:
    """Read a table of the model store, building it first when absent.

    A new table is written beside its place and moved there when complete.
    """
    if not _exists(spark, os.path.join(path, "_SUCCESS")):
        fresh = f"{path}-{uuid.uuid4().hex}"
        build().write.parquet(fresh)
        return spark.read.parquet(move_into_place(spark, fresh, path))
    return spark.read.parquet(path)


def stored_split(spark: SparkSession, tables_dir: str, seed: int = sampling.DEFAULT_SEED) -> DataFrame:
    """The seed training set with its train/test split, kept in the model store.

    Tuning, evaluation and the final fit all read this one table, so the
    corpus is labelled and sampled once per store.
    """
    path = os.path.join(store_path(spark, tables_dir, seed), "split")
    return stored_table(spark, path, lambda: sampling.split_training_set(spark, tables_dir, seed))


def stored_folds(spark: SparkSession, tables_dir: str, seed: int = sampling.DEFAULT_SEED) -> DataFrame:
    """Train rows of the stored split with their cross-validation fold."""
    path = os.path.join(store_path(spark, tables_dir, seed), "folds")

    def build():
        train = stored_split(spark, tables_dir, seed).where(F.col("split") == "train").drop("split")
        return sampler.stratified_folds(train, "category", sampling.N_FOLDS, seed + 7)

    return stored_table(spark, path, build)


# ------------------------------------------------------------------ tuning


def tune_classifier(spark: SparkSession, tables_dir: str, seed: int = sampling.DEFAULT_SEED) -> DataFrame:
    """Cross-validated ROC AUC, accuracy, sensitivity and specificity over the penalty x mixture grid.

    Computed once per model store and read back afterwards.
    """
    path = os.path.join(store_path(spark, tables_dir, seed), "tuning")
    return stored_table(spark, path, lambda: tuning.tune(stored_folds(spark, tables_dir, seed)))


def best_point(spark: SparkSession, tables_dir: str, seed: int = sampling.DEFAULT_SEED) -> tuple[float, float]:
    row = tune_classifier(spark, tables_dir, seed).where("is_best").select("penalty", "mixture").first()
    return float(row.penalty), float(row.mixture)


# ---------------------------------------------------------------- training


def _evaluate(model: PipelineModel, test: DataFrame) -> dict:
    scored = ml.score(model, test).withColumn("label", ml.label_column(F.col("category")))
    r = ml.binary_metrics(scored, "prob_eee", "label", []).first()
    return {
        "test_accuracy": r.accuracy,
        "test_roc_auc": r.roc_auc,
        "test_sensitivity": r.sensitivity,
        "test_specificity": r.specificity,
    }


def fit_and_save(
    spark: SparkSession,
    split: DataFrame,
    penalty: float,
    mixture: float,
    path: str,
) -> DataFrame:
    """Evaluate on held-out rows, refit on all rows, save the model and its metadata row.

    ``split`` holds the training set with ``split`` = 'train'/'test'.
    """
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")

    def evaluated() -> dict:
        return _evaluate(ml.fit_classifier(train, penalty, mixture), test)

    def saved() -> PipelineModel:
        model = ml.fit_classifier(split, penalty, mixture)
        fresh = os.path.join(path, f"pipeline-{uuid.uuid4().hex}")
        model.save(fresh)
        return PipelineModel.load(move_into_place(spark, fresh, os.path.join(path, "pipeline")))

    # the held-out evaluation and the final refit are independent Spark jobs
    with ThreadPoolExecutor(max_workers=2) as pool:
        metrics_job, final_job = pool.submit(evaluated), pool.submit(saved)
        metrics, final = metrics_job.result(), final_job.result()
    counts = {(r.split, r.category): r["count"] for r in split.groupBy("split", "category").count().collect()}
    vocab = next(s for s in final.stages if isinstance(s, CountVectorizerModel)).vocabulary
    row = {
        "model_id": uuid.uuid4().hex,
        "trained_at": dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),
        "n_train": sum(v for (s, _), v in counts.items() if s == "train"),
        "n_test": sum(v for (s, _), v in counts.items() if s == "test"),
        "n_train_eee": counts.get(("train", "EEE"), 0),
        "n_train_other": counts.get(("train", "other"), 0),
        "vocabulary_size": len([t for t in vocab if t != "\u0000"]),
        "penalty": penalty,
        "mixture": mixture,
        **metrics,
    }
    return stored_table(spark, os.path.join(path, "metadata"), lambda: spark.createDataFrame([row], METADATA_SCHEMA))


def train_classifier(spark: SparkSession, tables_dir: str, seed: int = sampling.DEFAULT_SEED) -> DataFrame:
    """Fit the tuned classifier on the seed training set, evaluate it on held-out rows, save it.

    Returns the model's metadata row; an already saved model is reused.
    """
    path = store_path(spark, tables_dir, seed)
    meta = os.path.join(path, "metadata")
    if _exists(spark, os.path.join(meta, "_SUCCESS")):
        return spark.read.parquet(meta)
    penalty, mixture = best_point(spark, tables_dir, seed)
    return fit_and_save(spark, stored_split(spark, tables_dir, seed), penalty, mixture, path)


_LOADED: dict[tuple[str, str], PipelineModel] = {}


def saved_model(spark: SparkSession, tables_dir: str, seed: int = sampling.DEFAULT_SEED) -> PipelineModel:
    """The saved classifier, training it first when the store has none.

    A loaded model is kept for the rest of the application, so jobs that
    score with it load it once.
    """
    path = os.path.join(store_path(spark, tables_dir, seed), "pipeline")
    key = (spark.sparkContext.applicationId, path)
    if key not in _LOADED:
        train_classifier(spark, tables_dir, seed)
        _LOADED[key] = PipelineModel.load(path)
    return _LOADED[key]


def cross_validated_predictions(spark: SparkSession, tables_dir: str, seed: int = sampling.DEFAULT_SEED) -> DataFrame:
    """Out-of-fold EEE probability of every training row at the chosen grid point.

    The folds' pipelines (features and classifier fitted on the other
    folds) are independent, so they are fitted concurrently.
    """
    penalty, mixture = best_point(spark, tables_dir, seed)
    folds = stored_folds(spark, tables_dir, seed)
    fold_ids = sorted(r.fold for r in folds.select("fold").distinct().collect())

    def held_out(f: int) -> DataFrame:
        model = ml.fit_classifier(folds.where(F.col("fold") != f), penalty, mixture)
        scored = ml.score(model, folds.where(F.col("fold") == f))
        return materialise(scored.select("rec_id", "fold", "category", "prob_eee"))

    with ThreadPoolExecutor(max_workers=max(1, len(fold_ids))) as pool:
        parts = list(pool.map(held_out, fold_ids))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("predicted", ml.predicted(F.col("prob_eee")))


def model_top_terms(spark: SparkSession, tables_dir: str, seed: int = sampling.DEFAULT_SEED, top: int = 20) -> DataFrame:
    """The largest coefficients in each direction of the saved classifier (dense ranks, ties kept)."""
    model = saved_model(spark, tables_dir, seed)
    return top_terms_of(spark, model, top)


def top_terms_of(spark: SparkSession, model: PipelineModel, top: int = 20) -> DataFrame:
    vocab = next(s for s in model.stages if isinstance(s, CountVectorizerModel)).vocabulary
    lr = next(s for s in model.stages if isinstance(s, LogisticRegressionModel))
    coef = lr.coefficients.toArray().tolist()
    # one row per vocabulary term: bounded by the vocabulary size
    terms = spark.createDataFrame(list(zip(vocab, coef)), "term string, coefficient double")
    terms = terms.where(F.col("coefficient") != 0.0).withColumn(
        "direction", F.when(F.col("coefficient") > 0, F.lit("EEE")).otherwise(F.lit("other"))
    )
    w = Window.partitionBy("direction").orderBy(F.abs(F.col("coefficient")).desc())
    return (
        terms.withColumn("rank", F.dense_rank().over(w).cast("int"))
        .where(F.col("rank") <= top)
        .select("direction", "rank", "term", "coefficient")
    )


# ------------------------------------------------------------------ scoring


def score_clean(model: PipelineModel, clean: DataFrame) -> DataFrame:
    """Classify clean records: all clean columns plus ``prob_eee`` and ``category``."""
    docs = clean.withColumn("combined_text", combine_text(F.col("title"), F.col("abstract")))
    scored = ml.score(model, docs).drop("combined_text")
    return scored.withColumn("category", ml.predicted(F.col("prob_eee")))


def score_corpus(spark: SparkSession, tables_dir: str, seed: int = sampling.DEFAULT_SEED) -> DataFrame:
    """Every clean record with its EEE probability and EEE/other classification."""
    model = saved_model(spark, tables_dir, seed)
    return score_clean(model, cleaning.clean_theses(spark, tables_dir))


def scored_corpus(spark: SparkSession, tables_dir: str, seed: int = sampling.DEFAULT_SEED) -> DataFrame:
    """The scored corpus materialised once for the reports that read it."""
    return materialise(score_corpus(spark, tables_dir, seed))


def write_score_corpus(spark: SparkSession, tables_dir: str, out_dir: str, seed: int = sampling.DEFAULT_SEED) -> DataFrame:
    """Batch job: write classified records per institution; return EEE/other counts."""
    scored = score_corpus(spark, tables_dir, seed)
    scored.write.partitionBy("institution").parquet(out_dir)
    # the counts need two columns of what was written, not the model again
    return class_summary(spark.read.schema(scored.schema).parquet(out_dir))
