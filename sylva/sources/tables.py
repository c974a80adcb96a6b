"""Typed readers for the input tables.

Every table is read with an explicit schema so that no job depends on schema
inference, and so that Parquet column pruning and filter pushdown apply.
``tables_dir`` is a folder holding one ``<name>.parquet`` per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

THESES = T.StructType(
    [
        T.StructField("rec_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("row_no", T.IntegerType()),
        T.StructField("title", T.StringType()),
        T.StructField("abstract", T.StringType()),
        T.StructField("authors", T.StringType()),
        T.StructField("pub_date", T.StringType()),
        T.StructField("degree", T.StringType()),
        T.StructField("program", T.StringType()),
        T.StructField("doi", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("harvested_at", T.TimestampType()),
    ]
)

EXPORT_FILES = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

LISTING_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("html", T.StringType()),
    ]
)

RECORD_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("html", T.StringType()),
    ]
)

REVIEWS = T.StructType(
    [
        T.StructField("review_id", T.LongType()),
        T.StructField("rec_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("doi", T.StringType()),
        T.StructField("verified_category", T.StringType()),
        T.StructField("reviewer", T.StringType()),
        T.StructField("review_round", T.IntegerType()),
        T.StructField("reviewed_at", T.TimestampType()),
    ]
)

INSTITUTIONS = T.StructType(
    [
        T.StructField("inst_code", T.StringType()),
        T.StructField("inst_name", T.StringType()),
        T.StructField("province", T.StringType()),
    ]
)

LEXICON = T.StructType(
    [
        T.StructField("term_id", T.LongType()),
        T.StructField("list_name", T.StringType()),
        T.StructField("match_kind", T.StringType()),
        T.StructField("pattern", T.StringType()),
    ]
)

SCHEMAS = {
    "theses": THESES,
    "export_files": EXPORT_FILES,
    "listing_pages": LISTING_PAGES,
    "record_pages": RECORD_PAGES,
    "reviews": REVIEWS,
    "institutions": INSTITUTIONS,
    "lexicon": LEXICON,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def theses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "theses")


def institutions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "institutions")


def lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "lexicon")


def reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "reviews")


def export_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "export_files")


def listing_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listing_pages")


def record_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "record_pages")
