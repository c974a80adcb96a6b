"""Weak labelling jobs: keyword rules and department lists over clean records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.operators import labels as ops
from sylva.plans import cleaning
from sylva.sources import tables


def rules(spark: SparkSession, tables_dir: str) -> list[ops.Rule]:
    return ops.load_rules(tables.lexicon(spark, tables_dir))


def weak_labelled(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Weak labels with the matched term ids and any extra clean columns kept."""
    clean = cleaning.clean_theses(spark, tables_dir)
    return ops.weak_labels(clean, rules(spark, tables_dir), keep=keep)


def weak_label_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyword counts, topic flags and provisional EEE/other label of every clean record."""
    return weak_labelled(spark, tables_dir).select(*ops.WEAK_LABEL_COLUMNS)


def write_weak_label_corpus(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Batch job: write the weakly labelled corpus as a table."""
    weak_label_corpus(spark, tables_dir).write.parquet(out_dir)


def rule_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often keyword rules fire and conflict, per institution and overall."""
    return ops.rule_coverage(weak_labelled(spark, tables_dir))


def lexicon_pattern_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean records matched by each keyword pattern."""
    rl = rules(spark, tables_dir)
    clean = cleaning.clean_theses(spark, tables_dir)
    return ops.pattern_hits(ops.weak_labels(clean, rl), rl, tables.lexicon(spark, tables_dir))


def label_counts_by_institution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Composition of provisional labels per institution."""
    return ops.label_counts(weak_labelled(spark, tables_dir))


def program_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels from department lists: EEE programs positive, listed non-EEE keywords negative."""
    return ops.program_labels(cleaning.clean_theses(spark, tables_dir), rules(spark, tables_dir))


def department_label_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provisional keyword-label mix per department."""
    return ops.department_profile(weak_labelled(spark, tables_dir, keep=("department",)))


_CLEAN = cleaning.CLEAN_THESES_SQL

_WEAK_SQL = f"""
WITH c AS ({_CLEAN}),
t AS (
  SELECT rec_id, institution, department,
         regexp_replace(coalesce(title, '') || ' ' || coalesce(abstract, ''), '^\\s+|\\s+$', '', 'g') AS combined_text
  FROM c
),
m AS (
  SELECT t.rec_id, l.term_id, l.list_name
  FROM t JOIN lexicon l
    ON l.match_kind = 'regex' AND l.list_name IN ('eee', 'geology', 'social', 'general')
   AND regexp_matches(lower(t.combined_text), l.pattern)
),
f AS (
  SELECT t.rec_id, any_value(t.institution) AS institution, any_value(t.department) AS department,
         any_value(t.combined_text) AS combined_text,
         CAST(count(m.term_id) FILTER (WHERE m.list_name = 'eee') AS INTEGER) AS n_eee,
         count(m.term_id) FILTER (WHERE m.list_name = 'geology') > 0 AS is_geo,
         count(m.term_id) FILTER (WHERE m.list_name = 'social') > 0 AS is_social,
         count(m.term_id) FILTER (WHERE m.list_name = 'general') > 0 AS is_general
  FROM t LEFT JOIN m ON m.rec_id = t.rec_id
  GROUP BY t.rec_id
),
s AS (
  SELECT f.*, CASE
    WHEN n_eee >= 2 AND NOT (is_geo OR is_social OR is_general) THEN 'positive_eee'
    WHEN is_general THEN 'negative_general'
    WHEN n_eee = 0 AND (is_geo OR is_social) THEN 'negative_near'
    WHEN n_eee = 0 THEN 'negative_clear'
    ELSE 'ambiguous' END AS label_status
  FROM f
)
SELECT rec_id, institution, combined_text, n_eee, is_geo, is_social, is_general, label_status,
       CASE WHEN label_status = 'positive_eee' THEN 'EEE'
            WHEN label_status = 'ambiguous' THEN NULL ELSE 'other' END AS category,
       department
FROM s
"""

WEAK_LABEL_CORPUS_SQL = f"""
SELECT rec_id, institution, combined_text, n_eee, is_geo, is_social, is_general, label_status, category
FROM ({_WEAK_SQL})
"""

RULE_COVERAGE_SQL = f"""
WITH w AS ({WEAK_LABEL_CORPUS_SQL})
SELECT institution, count(*) AS n,
  count(*) FILTER (WHERE n_eee >= 2 AND NOT (is_geo OR is_social OR is_general)) AS eee_2plus_clean,
  count(*) FILTER (WHERE n_eee = 1) AS eee_1,
  count(*) FILTER (WHERE n_eee = 0) AS eee_0,
  count(*) FILTER (WHERE is_geo AND n_eee = 0) AS geo_neg,
  count(*) FILTER (WHERE is_social AND n_eee = 0) AS social_neg,
  count(*) FILTER (WHERE is_general AND n_eee = 0) AS general_neg,
  count(*) FILTER (WHERE n_eee >= 1 AND is_geo) AS conflict_geo,
  count(*) FILTER (WHERE n_eee >= 1 AND is_social) AS conflict_social,
  count(*) FILTER (WHERE n_eee >= 1 AND is_general) AS conflict_general
FROM w GROUP BY ROLLUP (institution)
"""

LEXICON_PATTERN_HITS_SQL = f"""
WITH c AS ({_CLEAN}),
t AS (
  SELECT rec_id, lower(regexp_replace(coalesce(title, '') || ' ' || coalesce(abstract, ''),
                                      '^\\s+|\\s+$', '', 'g')) AS txt
  FROM c
),
n AS (SELECT count(*) AS total FROM t)
SELECT l.term_id, l.list_name, l.pattern,
       (SELECT count(*) FROM t WHERE regexp_matches(t.txt, l.pattern)) AS n_docs,
       (SELECT count(*) FROM t WHERE regexp_matches(t.txt, l.pattern)) / (SELECT total FROM n) AS share
FROM lexicon l
WHERE l.match_kind = 'regex' AND l.list_name IN ('eee', 'geology', 'social', 'general')
"""

LABEL_COUNTS_BY_INSTITUTION_SQL = f"""
WITH w AS ({WEAK_LABEL_CORPUS_SQL})
SELECT institution, label_status, any_value(category) AS category, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY institution) AS share
FROM w GROUP BY institution, label_status
"""

PROGRAM_LABELS_SQL = f"""
WITH c AS ({_CLEAN}),
s AS (
  SELECT rec_id, department, CASE
    WHEN department IS NULL THEN 'unlabeled'
    WHEN department IN (SELECT pattern FROM lexicon WHERE list_name = 'program_positive') THEN 'positive'
    WHEN EXISTS (SELECT 1 FROM lexicon l WHERE l.list_name = 'program_negative'
                 AND regexp_matches(department, l.pattern)) THEN 'negative'
    ELSE 'unlabeled' END AS label_status
  FROM c
)
SELECT rec_id, department, label_status,
       CASE label_status WHEN 'positive' THEN 'EEE' WHEN 'negative' THEN 'other' END AS category
FROM s
"""

DEPARTMENT_LABEL_PROFILE_SQL = f"""
WITH w AS ({_WEAK_SQL})
SELECT department, count(*) AS n,
       count(*) FILTER (WHERE category = 'EEE') AS n_positive,
       count(*) FILTER (WHERE category = 'other') AS n_negative,
       count(*) FILTER (WHERE category IS NULL) AS n_ambiguous,
       count(*) FILTER (WHERE category = 'EEE') / count(*) AS positive_share
FROM w GROUP BY department
"""
