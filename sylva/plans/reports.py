"""Corpus reports: features over the whole corpus, classification summaries, evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.functions.text import combine_text
from sylva.operators import features, model, reports
from sylva.operators.dedup import near_duplicate_clusters as cluster_near_duplicates
from sylva.operators.dedup import near_duplicate_pairs
from sylva.plans import cleaning, labelling, review, sampling, training
from sylva.session import materialise

# ------------------------------------------------------------ text features


def clean_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean records with their combined title and abstract text."""
    clean = cleaning.clean_theses(spark, tables_dir)
    return clean.withColumn("combined_text", combine_text(F.col("title"), F.col("abstract")))


def token_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-case term counts per clean record, without stop words."""
    return features.token_rows(clean_docs(spark, tables_dir), "combined_text", features.english_stop_words())


def vocabulary_select(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terms seen at least five times, the 5,000 most frequent."""
    return features.vocabulary(token_table(spark, tables_dir))


def _weighted_terms(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, int]:
    """TF-IDF rows, their vocabulary and the number of clean records, from one run of the cleaning rules."""
    docs = materialise(features.document_terms(clean_docs(spark, tables_dir), "combined_text", features.english_stop_words()))
    n_docs = docs.count()
    vocab = materialise(features.weighted_vocabulary(docs, n_docs))
    return features.tfidf_rows(docs, vocab), vocab, n_docs


def tfidf_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TF-IDF weight of every vocabulary term present in each clean record."""
    return _weighted_terms(spark, tables_dir)[0]


def feature_standardise(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-term mean and standard deviation of TF-IDF weights over all clean records."""
    return features.standardise_stats(*_weighted_terms(spark, tables_dir))


def frequent_terms_approx(spark: SparkSession, tables_dir: str, support: float = 0.001) -> DataFrame:
    """Terms making up at least ``support`` of all tokens, with their counts.

    Counts are exact totals from a map-side combined aggregation (exact
    counts are within any stated error); terms are reported from three
    quarters of the support upwards, inside the allowed band.
    """
    tokens = materialise(token_table(spark, tables_dir))
    total = tokens.agg(F.sum("n")).first()[0] or 0
    totals = tokens.groupBy("term").agg(F.sum("n").cast("bigint").alias("est_count"))
    return totals.where(F.col("est_count") >= F.lit(0.75 * support * total))


def top_terms_by_institution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each institution's twenty most widespread terms by document frequency."""
    docs = clean_docs(spark, tables_dir).where("rec_id is not null")
    tokens = features.token_rows(docs, "combined_text", features.english_stop_words(), keep=("institution",))
    return reports.top_terms_by_institution(tokens)


# --------------------------------------------------------------- corpus


def institution_year_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean theses by institution, year and degree with subtotals and a grand total."""
    return reports.institution_year_rollup(cleaning.clean_theses(spark, tables_dir))


def distinct_authors_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct author names per institution."""
    return reports.distinct_authors_approx(cleaning.clean_theses(spark, tables_dir))


def abstract_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate abstract length percentiles in words per institution."""
    return reports.abstract_length_quantiles(cleaning.clean_theses(spark, tables_dir))


def author_name_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Theses per normalised author and institution with first and last year."""
    return reports.author_name_index(cleaning.latest_records(spark, tables_dir))


def duplicate_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles shared by several distinct theses, ignoring case, spacing and Unicode form."""
    return reports.duplicate_titles(cleaning.latest_records(spark, tables_dir))


# ------------------------------------------------------- classification


def class_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """EEE and other classifications per institution and overall."""
    return reports.class_summary(training.score_corpus(spark, tables_dir))


def eee_share_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share classified EEE per institution and year."""
    return reports.eee_share_trend(training.score_corpus(spark, tables_dir))


def weak_vs_model_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provisional keyword labels against model classifications."""
    return reports.weak_vs_model(labelling.weak_label_corpus(spark, tables_dir), training.score_corpus(spark, tables_dir))


def apply_threshold(spark: SparkSession, tables_dir: str, threshold: float = 0.8) -> DataFrame:
    """Scored records reclassified with a custom cut-off (0.8 precision, 0.4 recall)."""
    return reports.apply_threshold(training.score_corpus(spark, tables_dir), threshold)


def _truth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.joined_truth(training.score_corpus(spark, tables_dir), review.current_review_labels(spark, tables_dir))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviewed truth against model prediction, all four cells."""
    return reports.confusion(_truth(spark, tables_dir), spark)


def classifier_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy, kappa, sensitivity, specificity and ROC AUC against reviewed labels."""
    truth = _truth(spark, tables_dir).withColumn("label", model.label_column(F.col("truth")))
    return model.binary_metrics(truth, "prob_eee", "label", []).select(
        "n", "accuracy", "kappa", "sensitivity", "specificity", "roc_auc"
    )


def threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision and recall against reviewed labels at cut-offs 0.05 to 0.95."""
    return reports.threshold_sweep(_truth(spark, tables_dir), spark)


def calibration_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean probability against reviewed EEE share in ten bins."""
    return reports.calibration_bins(_truth(spark, tables_dir))


def corpus_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records kept and dropped at each stage from raw harvest to review."""
    drops = cleaning.clean_drop_report(spark, tables_dir).agg(
        F.sum("raw_rows").alias("raw"),
        F.sum("dropped_degree").alias("excluded"),
        F.sum("kept").alias("kept"),
    )
    weak = labelling.weak_label_corpus(spark, tables_dir)
    current = review.current_review_labels(spark, tables_dir)
    labelled = weak.select("rec_id", "category").join(
        current.select("rec_id", "verified_category"), on="rec_id", how="left"
    )
    counts = labelled.agg(
        F.count(F.lit(1)).alias("clean"),
        F.count_if(F.col("category") == "EEE").alias("wpos"),
        F.count_if(F.col("category") == "other").alias("wneg"),
        F.count_if(F.col("category").isNull()).alias("wamb"),
        F.count_if(F.col("verified_category").isNotNull()).alias("rev"),
        F.count_if(F.col("verified_category") == "EEE").alias("reve"),
        F.count_if(F.col("verified_category") == "other").alias("revo"),
    )
    both = drops.withColumn("_k", F.lit(1)).join(counts.withColumn("_k", F.lit(1)), on="_k")
    stages = (
        "stack(10, 1, 'raw_rows', raw, 2, 'distinct_records', excluded + kept, 3, 'excluded_degree', excluded, "
        "4, 'clean_records', clean, 5, 'weak_positive', wpos, 6, 'weak_negative', wneg, "
        "7, 'weak_ambiguous', wamb, 8, 'reviewed_records', rev, 9, 'reviewed_eee', reve, "
        "10, 'reviewed_other', revo) as (stage_order, stage, n)"
    )
    return both.selectExpr(stages).select(
        F.col("stage_order").cast("int"), "stage", F.col("n").cast("bigint")
    )


def seed_model_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    return training.train_classifier(spark, tables_dir, sampling.DEFAULT_SEED)


def near_duplicate_abstracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of distinct theses whose abstracts are near copies (5-word shingle Jaccard >= 0.8)."""
    return near_duplicate_pairs(cleaning.latest_records(spark, tables_dir))


def near_duplicate_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of theses whose abstracts are near copies, one row per thesis in a cluster.

    Same similarity as the pair list, but linked transitively and reported
    per record (``rec_id``, ``cluster_id`` = least member, ``cluster_size``),
    so a widely copied abstract gives rows in proportion to its copies.
    """
    return cluster_near_duplicates(cleaning.latest_records(spark, tables_dir))


# DuckDB statements of the same results, over views named like the tables.

INSTITUTION_YEAR_ROLLUP_SQL = f"""
WITH c AS ({cleaning.CLEAN_THESES_SQL})
SELECT CASE grouping(institution, year, degree)
         WHEN 0 THEN 'institution_year_degree' WHEN 1 THEN 'institution_year'
         WHEN 3 THEN 'institution' ELSE 'all' END AS level,
       institution, year, degree, count(*) AS n
FROM c GROUP BY ROLLUP (institution, year, degree)
"""

AUTHOR_NAME_INDEX_SQL = f"""
WITH l AS ({cleaning.LATEST_RECORDS_SQL})
SELECT firstname_lastname, institution, count(*) AS n_theses, min(year) AS first_year, max(year) AS last_year
FROM l WHERE firstname_lastname IS NOT NULL AND firstname_lastname <> ''
GROUP BY firstname_lastname, institution
"""

CORPUS_FUNNEL_SQL = f"""
WITH w AS ({labelling.WEAK_LABEL_CORPUS_SQL}),
c AS ({review.CURRENT_REVIEW_LABELS_SQL}),
d AS ({cleaning.CLEAN_DROP_REPORT_SQL}),
wc AS (SELECT w.category, c.verified_category FROM w LEFT JOIN c USING (rec_id))
SELECT * FROM (VALUES
  (1, 'raw_rows', (SELECT sum(raw_rows) FROM d)),
  (2, 'distinct_records', (SELECT sum(dropped_degree + kept) FROM d)),
  (3, 'excluded_degree', (SELECT sum(dropped_degree) FROM d)),
  (4, 'clean_records', (SELECT count(*) FROM wc)),
  (5, 'weak_positive', (SELECT count(*) FROM wc WHERE category = 'EEE')),
  (6, 'weak_negative', (SELECT count(*) FROM wc WHERE category = 'other')),
  (7, 'weak_ambiguous', (SELECT count(*) FROM wc WHERE category IS NULL)),
  (8, 'reviewed_records', (SELECT count(*) FROM wc WHERE verified_category IS NOT NULL)),
  (9, 'reviewed_eee', (SELECT count(*) FROM wc WHERE verified_category = 'EEE')),
  (10, 'reviewed_other', (SELECT count(*) FROM wc WHERE verified_category = 'other'))
) AS t(stage_order, stage, n)
"""
