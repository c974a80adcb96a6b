"""From raw documents to token ids: drop poor texts, near copies and benchmark leaks, mask secrets, tokenize.

Each stage takes the documents that the stage before it has kept.  Its result
is written as Parquet to the shared work folder and read again, so a lost
executor costs no more than the running stage.
"""

from __future__ import annotations

import itertools
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sylva.llm.byte_bpe import tokenize
from sylva.llm.decontamination import find_passages
from sylva.llm.minhash import near_duplicates
from sylva.llm.quality import drop_poor, fit_rules
from sylva.llm.secret_scan import mask_secrets
from sylva.session import materialise, ship_package, workspace_path
from sylva.sources.tables import table_path


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the learned quality rules reject."""
    return drop_poor(docs, fit_rules(docs, spark.read.parquet(table_path(sf_dir, "labels"))))


def number_rows(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a unique integer per row, as ids may be null or repeated, and the name of that new column.

    The number follows from the row's place in its Parquet file, so it stays
    the same however often and wherever the row is read.  Documents that
    come from no file are written to one first.
    """
    if not docs.inputFiles():
        folder = workspace_path(spark, f"documents-{uuid.uuid4().hex}")
        docs.write.parquet(folder)
        docs = spark.read.parquet(folder)
    key = next(name for name in map("row_key{}".format, itertools.count()) if name not in docs.columns)
    place = docs.metadataColumn("_metadata")
    placed = docs.withColumn(key, F.struct(place["file_path"].alias("file"), place["row_index"].alias("row")))
    # one row per file, a list that Spark's own scan of the table keeps on the driver as well
    files = placed.select(F.col(f"{key}.file").alias("file")).distinct()
    numbers = F.broadcast(files.withColumn("number", F.row_number().over(Window.orderBy("file"))).select(F.struct("file", "number").alias("known")))
    joined = placed.join(numbers, F.col(f"{key}.file") == F.col("known.file"))
    return joined.select(*docs.columns, (F.shiftleft(F.col("known.number").cast("long"), 40) + F.col(f"{key}.row")).alias(key)), key


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least id of each group that shares 80% of its five-word shingles.

    Null and wordless texts stay.  Rows are judged one by one, also those with a null or repeated id.
    """
    rows, key = number_rows(spark, docs)
    copies = materialise(near_duplicates(rows, key).where(F.col(key) != F.col("component_id")).select(F.col(key).alias("row"), "component_id"))
    members = copies.union(copies.select("component_id", "component_id").distinct())
    ids = rows.select(F.col(key).alias("row"), "doc_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    first = members.join(ids, "row").groupBy("component_id").agg(F.min(order).alias("first"))
    dropped = members.select("row").join(first.select("first.row"), "row", "left_anti")
    return rows.join(dropped, F.col(key) == F.col("row"), "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item.  Rows are judged one by one, also those with a null or repeated id."""
    rows, key = number_rows(spark, docs)
    leaks = find_passages(rows, spark.read.parquet(table_path(sf_dir, "benchmark")), key).select(F.col(key).alias("row")).distinct()
    return rows.join(leaks, F.col(key) == F.col("row"), "left_anti").select(docs.columns)


def mask_document_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts by their kind."""
    ship_package(spark)
    masked = docs.withColumn("text", mask_secrets(F.col("text")))
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the packed token ids of every text, their number, and whether they decode to the same text."""
    encoded = tokenize(docs)
    same = F.col("decoded") == F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long")).withColumn("decodes_back", same).drop("decoded")


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", mask_document_secrets),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table below ``sf_dir``."""
    folder = workspace_path(spark, f"corpus-{uuid.uuid4().hex}")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
