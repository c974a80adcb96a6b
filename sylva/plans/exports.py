"""Jobs over CSV export files: parse, report, clean and write per institution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.functions.text import resolve_degree
from sylva.operators.cleaning import by_record_rules, enrich_institution
from sylva.session import materialise
from sylva.sources import exports, tables

CLEAN_EXPORT_COLUMNS = [
    "file_id",
    "row_no",
    "institution",
    "institution_fullname",
    "title",
    "abstract",
    "author",
    "firstname_lastname",
    "year",
    "degree",
    "link",
]


def parsed_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exports.parse_exports(tables.export_files(spark, tables_dir))


def ingest_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Harvest records parsed from readable CSV export files."""
    return exports.export_records(parsed_exports(spark, tables_dir))


def export_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export file: layout, whether it was read and how many records it gave."""
    return exports.export_file_report(parsed_exports(spark, tables_dir))


def clean_export_records(records: DataFrame, institutions: DataFrame) -> DataFrame:
    """MSc/PhD export records under the same degree, year and author rules as the harvest."""
    return enrich_institution(by_record_rules(records), institutions).select(*CLEAN_EXPORT_COLUMNS)


def clean_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean MSc/PhD records from all export files, files of one institution unioned."""
    return clean_export_records(ingest_exports(spark, tables_dir), tables.institutions(spark, tables_dir))


def run_export_cleaning(spark: SparkSession, tables_dir: str, records_dir: str, clean_dir: str) -> dict:
    """Batch job: parse exports once, write records and clean records, report problems.

    Returns the unreadable files and the per-institution count of rows
    dropped for degree.
    """
    parsed = materialise(parsed_exports(spark, tables_dir))
    records = exports.export_records(parsed)
    records.write.parquet(records_dir)
    clean = clean_export_records(records, tables.institutions(spark, tables_dir))
    clean.write.partitionBy("institution").parquet(
        clean_dir
    )
    bad = exports.export_file_report(parsed).where(F.col("status") == "bad")
    dropped = (
        records.withColumn("ok", resolve_degree(F.col("degree")).isNotNull())
        .groupBy("institution")
        .agg(F.count_if(~F.col("ok")).alias("dropped_degree"))
    )
    return {"bad_files": bad, "dropped": dropped}
