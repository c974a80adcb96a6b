"""One clean MSc/PhD corpus from harvest rows, CSV export files and stored repository pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.functions.text import resolve_degree
from sylva.operators.cleaning import by_record_rules
from sylva.plans import cleaning, exports, pages
from sylva.session import materialise

COLUMNS = ["title", "abstract", "author", "firstname_lastname", "year", "degree"]
ITEM_FIELDS = {"title": "Title", "abstract": "Abstract", "authors": "Author", "pub_date": "Date Issued", "degree": "Degree"}


def _host(url: Column) -> Column:
    return F.when(url.contains("://"), F.regexp_extract(url, "://([^/]*)", 1))


def page_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records of item pages: ``details`` from definition lists, ``table`` from field tables."""
    details = pages.merge_listing_details(spark, tables_dir).select(
        F.lit("details").alias("source"),
        "url",
        "title",
        "abstract",
        F.col("author").alias("authors"),
        F.col("year").cast("string").alias("pub_date"),
        "degree",
    )
    # a page has one value per field, so max() only picks it out
    values = [F.max(F.when(F.col("field") == field, F.col("value"))).alias(name) for name, field in ITEM_FIELDS.items()]
    table = pages.extract_item_tables(spark, tables_dir).groupBy("url").agg(*values).withColumn("source", F.lit("table"))
    return details.unionByName(table).withColumn("institution", _host(F.col("url")))


def build_full_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean records of every source under the same degree, year and author rules.

    A thesis found in two sources stays twice: ``source`` and ``source_key``
    say where each record comes from.
    """
    head = ["source", "source_key", "institution", "institution_fullname"]
    harvest = cleaning.clean_theses(spark, tables_dir).select(
        F.lit("harvest").alias("source"), F.col("rec_id").cast("string").alias("source_key"), *head[2:], *COLUMNS
    )
    exported = exports.clean_exports(spark, tables_dir).select(
        F.lit("export").alias("source"), F.concat_ws(":", "file_id", "row_no").alias("source_key"), *head[2:], *COLUMNS
    )
    stored = by_record_rules(page_records(spark, tables_dir)).select(
        "source", F.col("url").alias("source_key"), "institution", F.lit(None).cast("string").alias("institution_fullname"), *COLUMNS
    )
    return harvest.unionByName(exported).unionByName(stored)


def dropped_for_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that are neither MSc nor PhD, per source and institution."""
    harvest = cleaning.clean_drop_report(spark, tables_dir).select(F.lit("harvest").alias("source"), "institution", "dropped_degree")
    exported = exports.ingest_exports(spark, tables_dir).select(F.lit("export").alias("source"), "institution", "degree")
    others = exported.unionByName(page_records(spark, tables_dir).select("source", "institution", "degree"))
    counted = others.groupBy("source", "institution").agg(F.count_if(resolve_degree(F.col("degree")).isNull()).alias("dropped_degree"))
    return harvest.unionByName(counted).where("dropped_degree > 0")


def write_full_corpus(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, DataFrame]:
    """Batch job: write the corpus per institution into a new folder; report unreadable files and dropped records."""
    materialise(build_full_corpus(spark, tables_dir)).write.partitionBy("institution").parquet(out_dir)
    bad = exports.export_file_report(spark, tables_dir).where(F.col("status") == "bad")
    return {"bad_files": bad, "dropped": dropped_for_degree(spark, tables_dir)}
