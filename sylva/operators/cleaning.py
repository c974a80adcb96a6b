"""Record cleaning: degree filter, institution lookup, year and author rules.

The raw harvest has exact repeated rows (same ``rec_id``), degrees outside
MSc/PhD, institution codes embedded in file names and author strings in
several shapes.  These operators turn it into one clean row per record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sylva.functions.text import (
    firstname_lastname,
    institution_code,
    is_blank,
    record_identity,
    record_year,
    resolve_degree,
    strip_date_prefix,
)

CLEAN_SCHEMA = (
    StructType()
    .add("rec_id", "long")
    .add("institution", "string")
    .add("institution_fullname", "string")
    .add("title", "string")
    .add("abstract", "string")
    .add("author", "string")
    .add("firstname_lastname", "string")
    .add("year", "integer")
    .add("degree", "string")
    .add("department", "string")
    .add("harvested_at", "timestamp")
)
CLEAN_COLUMNS = CLEAN_SCHEMA.fieldNames()


def with_institution(raw: DataFrame) -> DataFrame:
    """Add the institution code taken from the file name."""
    return raw.withColumn("institution", institution_code(F.col("file_name")))


def distinct_records(raw: DataFrame) -> DataFrame:
    """One row per ``rec_id``: repeated harvest rows are exact copies.

    ``dropDuplicates`` aggregates map-side first, so a record repeated many
    times is collapsed inside each input partition before the shuffle.
    """
    return raw.dropDuplicates(["rec_id"])


def enrich_institution(records: DataFrame, institutions: DataFrame) -> DataFrame:
    """Left join the institution lookup by exact code for its full name.

    The lookup is a small reference table; Catalyst broadcasts it from its
    file statistics, under ``spark.sql.autoBroadcastJoinThreshold``.
    """
    lookup = institutions.select(
        F.col("inst_code").alias("institution"), F.col("inst_name").alias("institution_fullname")
    )
    return records.join(lookup, on="institution", how="left")


def by_record_rules(records: DataFrame) -> DataFrame:
    """The MSc and PhD rows of ``records``, with degree, author, name and year read from degree, authors and pub_date."""
    return (
        records.withColumn("degree", resolve_degree(F.col("degree")))
        .where(F.col("degree").isNotNull())
        .withColumn("author", strip_date_prefix(F.col("authors")))
        .withColumn("firstname_lastname", firstname_lastname(F.col("author")))
        .withColumn("year", record_year(F.col("pub_date"), F.col("authors")))
    )


def clean_records(raw: DataFrame, institutions: DataFrame, with_identity: bool = False) -> DataFrame:
    """Clean MSc/PhD records, one per ``rec_id``.

    Degree, year and author rules are column expressions evaluated before
    the de-duplication shuffle, and rows that fail the degree rule are
    dropped before it, so the shuffle carries only kept rows.  With
    ``with_identity`` the DOI/link identity of the thesis is kept as well.
    """
    resolved = (
        with_institution(raw)
        .withColumn("degree", resolve_degree(F.col("degree")))
        .where(F.col("degree").isNotNull())
    )
    extra = []
    if with_identity:
        resolved = resolved.withColumn("identity", record_identity(F.col("doi"), F.col("url"), F.col("rec_id")))
        extra = ["identity"]
    cleaned = (
        distinct_records(resolved)
        .withColumn("author", strip_date_prefix(F.col("authors")))
        .withColumn("firstname_lastname", firstname_lastname(F.col("author")))
        .withColumn("year", record_year(F.col("pub_date"), F.col("authors")))
        .withColumn("department", F.col("program"))
    )
    return enrich_institution(cleaned, institutions).select(*CLEAN_COLUMNS, *extra)


def latest_versions(clean: DataFrame) -> DataFrame:
    """Keep the newest version per thesis identity.

    The newest version has the greatest ``harvested_at``; ties go to the
    greatest ``rec_id``.  ``max_by`` over a struct has map-side
    partial aggregation, so a hot identity is reduced inside each partition
    before the shuffle instead of being sorted in one window partition.
    """
    cols = [c for c in clean.columns if c != "identity"]
    latest = clean.groupBy("identity").agg(
        F.max_by(F.struct(*cols), F.struct("harvested_at", "rec_id")).alias("r")
    )
    return latest.select(*[F.col(f"r.{c}").alias(c) for c in cols], "identity")


def drop_report(raw: DataFrame) -> DataFrame:
    """Per institution: raw rows, repeated rows, rows dropped for degree, kept.

    One shuffle: rows are first reduced to one per ``rec_id`` with their
    multiplicity, then summed per institution.
    """
    per_record = (
        with_institution(raw)
        .groupBy("rec_id")
        .agg(
            F.first("institution").alias("institution"),
            F.count(F.lit(1)).alias("copies"),
            F.first(resolve_degree(F.col("degree")).isNotNull()).alias("kept"),
        )
    )
    return (
        per_record.groupBy("institution")
        .agg(
            F.sum("copies").alias("raw_rows"),
            (F.sum("copies") - F.count(F.lit(1))).alias("repeated_rows"),
            F.count_if(~F.col("kept")).alias("dropped_degree"),
            F.count_if(F.col("kept")).alias("kept"),
        )
        .select(
            "institution",
            F.col("raw_rows").cast("bigint"),
            F.col("repeated_rows").cast("bigint"),
            F.col("dropped_degree").cast("bigint"),
            F.col("kept").cast("bigint"),
        )
    )


def validate(raw: DataFrame, institutions: DataFrame) -> DataFrame:
    """Required-field checks per record, with a sorted list of problem codes."""
    rec = with_institution(distinct_records(raw))
    codes = institutions.select(F.col("inst_code").alias("institution"), F.lit(True).alias("known"))
    rec = rec.join(codes, on="institution", how="left")
    problems = F.array_compact(
        F.array(
            F.when(is_blank(F.col("title")), F.lit("no_title")),
            F.when(is_blank(F.col("abstract")), F.lit("no_abstract")),
            F.when(is_blank(F.col("authors")), F.lit("no_author")),
            F.when(record_year(F.col("pub_date"), F.col("authors")).isNull(), F.lit("no_year")),
            F.when(resolve_degree(F.col("degree")).isNull(), F.lit("bad_degree")),
            F.when(F.col("known").isNull(), F.lit("unknown_institution")),
        )
    )
    return rec.select(
        "rec_id",
        "institution",
        F.array_sort(problems).alias("problems"),
    ).select("rec_id", "institution", (F.size("problems") == 0).alias("is_valid"), "problems")


def unmatched_institutions(raw: DataFrame, institutions: DataFrame) -> DataFrame:
    """Institution codes in file names that the lookup lacks."""
    codes = institutions.select(F.col("inst_code").alias("institution"))
    return (
        with_institution(raw)
        .join(codes, on="institution", how="left_anti")
        .groupBy("institution")
        .agg(
            F.count_distinct("rec_id").alias("n_records"),
            F.count_distinct("file_name").alias("n_files"),
        )
    )


def reharvest_changes(raw: DataFrame) -> DataFrame:
    """Identities harvested under two or more record ids, with change flags.

    Titles and abstracts are compared by a 64-bit hash of (is-null, value):
    a value changed exactly when the least and greatest hash differ.  The
    aggregate state per identity stays a few numbers however long the
    abstracts are, and min/max need no distinct-aggregate expansion.
    """
    ident = raw.withColumn("identity", record_identity(F.col("doi"), F.col("url"), F.col("rec_id")))

    def value_hash(c: str):
        return F.xxhash64(F.col(c).isNull(), F.coalesce(F.col(c), F.lit("")))

    return (
        ident.select(
            "identity",
            "rec_id",
            "harvested_at",
            value_hash("title").alias("th"),
            value_hash("abstract").alias("ah"),
        )
        .groupBy("identity")
        .agg(
            F.count_distinct("rec_id").alias("n_versions"),
            F.min("harvested_at").alias("first_harvest"),
            F.max("harvested_at").alias("last_harvest"),
            (F.min("th") != F.max("th")).alias("title_changed"),
            (F.min("ah") != F.max("ah")).alias("abstract_changed"),
        )
        .where(F.col("n_versions") >= 2)
    )
