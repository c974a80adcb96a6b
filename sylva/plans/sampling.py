"""Training-set and review sampling jobs.

Labels are materialised once in the shared checkpoint folder before drawing,
because the draw reads them more than once (stratum sizes, then candidates)
and keyword matching is the costly part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.operators import sampling as ops
from sylva.operators.cleaning import clean_records
from sylva.operators.labels import weak_labels
from sylva.plans import labelling
from sylva.session import materialise
from sylva.sources import tables
from sylva.sources.csv_files import write_csv

DEFAULT_SEED = 20240

# Seed training quotas per provisional label status.
SEED_QUOTAS = {"positive_eee": 350, "negative_clear": 200, "negative_near": 100, "negative_general": 50}

# Spot-check pool sizes: clean keyword positives and near negatives.
REVIEW_POOLS = {"positive": 100, "near": 20}

TRAIN_FRACTION = 0.8
N_FOLDS = 5

SEED_COLUMNS = ["rec_id", "institution", "label_status", "category", "combined_text", "title", "abstract"]


def seed_training_set(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Quota sample of weakly labelled records, in shuffled order.

    Records are drawn by id and label status alone.  Only the few that are
    drawn are read again with their texts.
    """
    labelled = materialise(labelling.weak_labelled(spark, tables_dir).select("rec_id", "label_status"))
    drawn = materialise(ops.quota_sample(labelled, "label_status", SEED_QUOTAS, seed).select("rec_id"))
    # at most as many rows as the quotas add up to, so they are broadcast
    raw = tables.theses(spark, tables_dir).join(F.broadcast(drawn), "rec_id", "left_semi")
    clean = clean_records(raw, tables.institutions(spark, tables_dir))
    rows = weak_labels(clean, labelling.rules(spark, tables_dir), keep=("title", "abstract"))
    return rows.orderBy(F.xxhash64("rec_id", F.lit(seed + 1))).select(*SEED_COLUMNS)


def write_seed_training_set(spark: SparkSession, tables_dir: str, out_dir: str, seed: int = DEFAULT_SEED) -> None:
    """Batch job: write the seed training set with the seed that drew it."""
    seed_training_set(spark, tables_dir, seed).withColumn("seed", F.lit(seed)).write.parquet(
        out_dir
    )


def review_sample(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Spot-check draws: 100 keyword positives and 20 geology near-negatives."""
    corpus = materialise(
        labelling.weak_labelled(spark, tables_dir, keep=("title",)).select(
            "rec_id", "institution", "title", "n_eee", "is_geo", "label_status"
        )
    )
    pools = corpus.where(F.col("label_status") == "positive_eee").withColumn("pool", F.lit("positive")).unionByName(
        corpus.where(F.col("is_geo") & (F.col("n_eee") == 0)).withColumn("pool", F.lit("near"))
    )
    drawn = ops.quota_sample(pools, "pool", REVIEW_POOLS, seed)
    return drawn.select("pool", "rec_id", "institution", "title", "n_eee")


def write_review_sample(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Batch job: write the spot-check draws as CSV files, a folder per pool."""
    write_csv(review_sample(spark, tables_dir), out_dir, ["pool"])


def balanced_program_set(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Program-labelled records downsampled so EEE and other are equally many."""
    labelled = materialise(labelling.program_labels(spark, tables_dir).where(F.col("category").isNotNull()))
    return ops.balance(labelled, "category", ["EEE", "other"], seed).select("rec_id", "category")


def split_training_set(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """The seed training set with its stratified 80/20 split (all seed columns kept)."""
    seed_set = materialise(seed_training_set(spark, tables_dir, seed))
    return ops.stratified_split(seed_set, "category", TRAIN_FRACTION, seed)


def stratified_split(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """80/20 train/test split of the seed training set, keeping class proportions."""
    return split_training_set(spark, tables_dir, seed).select("rec_id", "category", "split")


def train_with_folds(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Train rows of the split with their cross-validation fold (all seed columns kept)."""
    split = materialise(split_training_set(spark, tables_dir, seed))
    train = split.where(F.col("split") == "train").drop("split")
    return ops.stratified_folds(train, "category", N_FOLDS, seed + 7)


def stratified_folds(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Five-fold assignment of the train rows with equal class shares."""
    return train_with_folds(spark, tables_dir, seed).select("rec_id", "category", "fold")
