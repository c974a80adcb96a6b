"""Cleaning jobs over the raw harvest table.

Each function takes a session and the folder holding the input tables and
returns a lazy DataFrame.  ``write_clean_theses`` is the batch job that
writes the clean table per institution and reports what was dropped.
The ``*_SQL`` constants state the same results in DuckDB SQL over views
named like the tables; the test suite compares both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.operators import cleaning as ops
from sylva.sources import csv_files, tables, versions


def clean_theses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean MSc/PhD thesis records with institution names, years and author names."""
    return ops.clean_records(tables.theses(spark, tables_dir), tables.institutions(spark, tables_dir))


def clean_with_identity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean records plus their thesis identity (DOI, else link, else record id)."""
    return ops.clean_records(
        tables.theses(spark, tables_dir), tables.institutions(spark, tables_dir), with_identity=True
    )


def latest_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current version per thesis identity among clean records."""
    return ops.latest_versions(clean_with_identity(spark, tables_dir))


def clean_drop_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw, repeated, degree-dropped and kept counts per institution."""
    return ops.drop_report(tables.theses(spark, tables_dir))


def validate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Required-field problems of every distinct harvested record."""
    return ops.validate(tables.theses(spark, tables_dir), tables.institutions(spark, tables_dir))


def unmatched_institutions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Institution codes in file names missing from the lookup."""
    return ops.unmatched_institutions(tables.theses(spark, tables_dir), tables.institutions(spark, tables_dir))


def reharvest_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Theses harvested more than once, with title/abstract change flags."""
    return ops.reharvest_changes(tables.theses(spark, tables_dir))


def write_clean_theses(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Batch job: write clean records as a new version of the table in ``out_dir``, partitioned by institution.

    ``written_clean_theses`` reads the table.  An institution's records
    replace those of earlier versions, whose files stay where they are.
    Returns the per-institution drop report.
    """
    versions.write_version(clean_theses(spark, tables_dir), out_dir)
    return clean_drop_report(spark, tables_dir)


def written_clean_theses(spark: SparkSession, out_dir: str) -> DataFrame:
    """The records that ``write_clean_theses`` wrote last for each institution."""
    return versions.read_latest(spark, out_dir, ops.CLEAN_SCHEMA)


def pool_clean_files(spark: SparkSession, folder: str) -> DataFrame:
    """Clean records from a folder of CSV files, one per institution, whose columns may differ."""
    return csv_files.conform(csv_files.read_pooled(spark, folder), ops.CLEAN_SCHEMA)


def write_quarantine(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Batch job: set records failing the required-field rules aside with their reasons."""
    checked = validate_records(spark, tables_dir)
    bad = checked.where(~F.col("is_valid"))
    bad.write.parquet(out_dir)
    return bad


# DuckDB statements of the same results, over views named like the tables.

DEGREE_SQL = """CASE
  WHEN regexp_matches(lower({c}), '\\bph\\.?d\\.?\\b|^doctoral$|doctor of philosophy') THEN 'PhD'
  WHEN regexp_matches(lower({c}), '\\bm\\.?sc?\\b|^masters?$|master of science') THEN 'MSc'
END"""

_STRIP = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def _strip(expr: str) -> str:
    return _STRIP.format(c=expr)


_AUTHOR = "regexp_replace(t.authors, '^\\s*\\([^)]*\\)\\s*', '')"
_BASE = _strip("regexp_replace(" + _strip("split_part(split_part(author, '|', 1), ';', 1)") + ", '\\.+$', '')")
_REST = _strip("substr(base, strpos(base, ',') + 1)")

CLEAN_THESES_SQL = f"""
WITH t AS (
  SELECT DISTINCT ON (rec_id) * FROM theses ORDER BY rec_id
), d AS (
  SELECT t.*, regexp_extract(t.file_name, '^[^-_]*') AS institution,
         {DEGREE_SQL.format(c="t.degree")} AS degree_clean,
         {_AUTHOR} AS author
  FROM t
), b AS (
  SELECT d.*, {_BASE} AS base FROM d WHERE degree_clean IS NOT NULL
)
SELECT b.rec_id, b.institution, i.inst_name AS institution_fullname, b.title, b.abstract, b.author,
       CASE WHEN strpos(b.base, ',') > 0
            THEN {_strip("regexp_extract(" + _REST + ", '^\\S*') || ' ' || split_part(b.base, ',', 1)")}
            ELSE b.base END AS firstname_lastname,
       CAST(coalesce(nullif(regexp_extract(b.pub_date, '[0-9]{{4}}'), ''),
                     nullif(regexp_extract(b.authors, '[0-9]{{4}}'), '')) AS INTEGER) AS year,
       b.degree_clean AS degree, b.program AS department, b.harvested_at
FROM b LEFT JOIN institutions i ON i.inst_code = b.institution
"""

CLEAN_DROP_REPORT_SQL = f"""
WITH r AS (
  SELECT regexp_extract(file_name, '^[^-_]*') AS institution, rec_id,
         {DEGREE_SQL.format(c="degree")} AS deg
  FROM theses
), d AS (
  SELECT DISTINCT ON (rec_id) institution, rec_id, deg FROM r ORDER BY rec_id
)
SELECT institution,
       (SELECT count(*) FROM r WHERE r.institution = x.institution) AS raw_rows,
       (SELECT count(*) FROM r WHERE r.institution = x.institution) - count(*) AS repeated_rows,
       count(*) FILTER (WHERE deg IS NULL) AS dropped_degree,
       count(*) FILTER (WHERE deg IS NOT NULL) AS kept
FROM d x GROUP BY institution
"""

UNMATCHED_INSTITUTIONS_SQL = """
SELECT regexp_extract(file_name, '^[^-_]*') AS institution,
       count(DISTINCT rec_id) AS n_records, count(DISTINCT file_name) AS n_files
FROM theses
WHERE regexp_extract(file_name, '^[^-_]*') NOT IN (SELECT inst_code FROM institutions)
GROUP BY 1
"""

_IDENTITY = """CASE
  WHEN doi IS NOT NULL AND lower(trim(doi)) <> '' THEN 'doi:' || lower(trim(doi))
  WHEN url IS NOT NULL THEN 'url:' || split_part(url, '?', 1)
  ELSE 'rec:' || CAST(rec_id AS VARCHAR) END"""

REHARVEST_CHANGES_SQL = f"""
SELECT identity, count(DISTINCT rec_id) AS n_versions, min(harvested_at) AS first_harvest,
       max(harvested_at) AS last_harvest,
       count(DISTINCT coalesce('v' || title, 'null')) > 1 AS title_changed,
       count(DISTINCT coalesce('v' || abstract, 'null')) > 1 AS abstract_changed
FROM (SELECT *, {_IDENTITY} AS identity FROM theses)
GROUP BY identity HAVING count(DISTINCT rec_id) >= 2
"""

LATEST_RECORDS_SQL = f"""
WITH c AS ({CLEAN_THESES_SQL}),
ids AS (SELECT DISTINCT ON (rec_id) rec_id, {_IDENTITY} AS identity FROM theses ORDER BY rec_id)
SELECT DISTINCT ON (identity) c.*, ids.identity
FROM c JOIN ids USING (rec_id)
ORDER BY identity, harvested_at DESC, rec_id DESC
"""

VALIDATE_RECORDS_SQL = f"""
WITH t AS (SELECT DISTINCT ON (rec_id) * FROM theses ORDER BY rec_id),
p AS (
  SELECT rec_id, regexp_extract(file_name, '^[^-_]*') AS institution,
    list_filter([
      CASE WHEN title IS NULL OR {_strip("title")} = '' THEN 'no_title' END,
      CASE WHEN abstract IS NULL OR {_strip("abstract")} = '' THEN 'no_abstract' END,
      CASE WHEN authors IS NULL OR {_strip("authors")} = '' THEN 'no_author' END,
      CASE WHEN coalesce(nullif(regexp_extract(pub_date, '[0-9]{{4}}'), ''),
                         nullif(regexp_extract(authors, '[0-9]{{4}}'), '')) IS NULL THEN 'no_year' END,
      CASE WHEN ({DEGREE_SQL.format(c="degree")}) IS NULL THEN 'bad_degree' END,
      CASE WHEN regexp_extract(file_name, '^[^-_]*') NOT IN (SELECT inst_code FROM institutions)
           THEN 'unknown_institution' END
    ], lambda x: x IS NOT NULL) AS problems
  FROM t
)
SELECT rec_id, institution, len(problems) = 0 AS is_valid, list_sort(problems) AS problems FROM p
"""
