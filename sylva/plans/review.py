"""Review jobs: current verdicts, conflicts, agreement, relabelling and queues."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.operators import reports, reviews
from sylva.operators.model import score
from sylva.plans import labelling, sampling, training
from sylva.session import materialise
from sylva.sources import csv_files, tables


def named_reviews(spark: SparkSession, tables_dir: str, per: tuple[str, ...] = ()) -> DataFrame:
    """The latest valid review per record and value of ``per``."""
    return reviews.named_reviews(tables.reviews(spark, tables_dir), tables.theses(spark, tables_dir), per)


def current_review_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current verdict per reviewed record, the latest review winning."""
    return reviews.current_verdicts(named_reviews(spark, tables_dir))


def review_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that reviewers called both EEE and other."""
    return reviews.conflicts(named_reviews(spark, tables_dir, ("reviewer", "verdict")))


def reviewer_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agreement and Cohen's kappa of each reviewer pair on shared records."""
    return reviews.reviewer_agreement(named_reviews(spark, tables_dir, ("reviewer",)))


def override_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provisional labels with verified verdicts taking precedence."""
    weak = labelling.weak_label_corpus(spark, tables_dir)
    return reviews.override(weak, current_review_labels(spark, tables_dir))


def write_override_labels(spark: SparkSession, tables_dir: str, out_dir: str, version: str) -> None:
    """Batch job: write the relabelled corpus as a new version, a partition of the table in ``out_dir``."""
    override_labels(spark, tables_dir).write.parquet(f"{out_dir.rstrip('/')}/version={version}")


def import_finished_reviews(spark: SparkSession, tables_dir: str, folder: str, out_dir: str) -> DataFrame:
    """Read the review files that people have filled in and sort their reviews by use.

    Writes two new tables below ``out_dir``: ``accepted``, in the columns of
    the reviews table, which the training rounds take as ``accepted_dir``;
    and ``set_aside``, the reviews without a verdict or a thesis, with the
    reason as ``status``.  Returns one row per review.
    """
    filled_in = csv_files.conform(csv_files.read_pooled(spark, folder), tables.REVIEWS)
    checked = materialise(reviews.check_finished(filled_in, tables.theses(spark, tables_dir)))
    accepted = checked.where(F.col("status") == "accepted").withColumnRenamed("verdict", "verified_category")
    accepted.select(*tables.REVIEWS.fieldNames()).write.parquet(f"{out_dir}/accepted")
    checked.where(F.col("status") != "accepted").write.parquet(f"{out_dir}/set_aside")
    return checked


def all_reviews(spark: SparkSession, tables_dir: str, imported: DataFrame | None = None) -> DataFrame:
    """The reviews table with the ``imported`` reviews, accepted from finished files.

    They replace those of the same id.  Imported reviews without a round
    belong to the one after the last.
    """
    revs = tables.reviews(spark, tables_dir)
    if imported is None:
        return revs
    last = revs.select("review_round").union(imported.select("review_round")).agg(F.max("review_round")).first()[0] or 0
    imported = imported.withColumn("review_round", F.coalesce("review_round", F.lit(last + 1)))
    return revs.join(imported, on="review_id", how="left_anti").unionByName(imported)


TRAINING_COLUMNS = ["rec_id", "institution", "label_status", "category", "combined_text", "title", "abstract", "origin"]


def grown_training(
    spark: SparkSession, tables_dir: str, rounds: list[int | None], seed: int = sampling.DEFAULT_SEED, imported: DataFrame | None = None
) -> list[DataFrame]:
    """The training set of every round: the seed set plus ambiguous records reviewed up to that round, or ever for None.

    Records are joined on their id only.  The corpus is labelled once, and
    only its reviewed ambiguous records are kept for the rounds.
    """
    seed_set = training.stored_split(spark, tables_dir, seed).drop("split")
    revs = all_reviews(spark, tables_dir, imported)
    named = materialise(reviews.named_reviews(revs, tables.theses(spark, tables_dir), ("review_round",)))
    weak = labelling.weak_labelled(spark, tables_dir, keep=("title", "abstract")).where(F.col("label_status") == "ambiguous")
    known = materialise(
        weak.drop("category")
        .join(named.select("rec_id").distinct(), on="rec_id", how="left_semi")
        .join(seed_set.select("rec_id"), on="rec_id", how="left_anti")
    )

    def up_to(last: int | None) -> DataFrame:
        current = reviews.current_verdicts(named if last is None else named.where(F.col("review_round") <= last))
        added = known.join(current.select("rec_id", F.col("verified_category").alias("category")), on="rec_id")
        seeds = seed_set.withColumn("origin", F.lit("seed"))
        return seeds.select(TRAINING_COLUMNS).unionByName(added.withColumn("origin", F.lit("review")).select(TRAINING_COLUMNS))

    return [up_to(last) for last in rounds]


def reviewed_training(
    spark: SparkSession, tables_dir: str, seed: int = sampling.DEFAULT_SEED, imported: DataFrame | None = None
) -> DataFrame:
    """Seed rows plus all reviewed ambiguous records, with the text columns needed for training."""
    return grown_training(spark, tables_dir, [None], seed, imported)[0]


def add_reviewed_training(spark: SparkSession, tables_dir: str, seed: int = sampling.DEFAULT_SEED) -> DataFrame:
    """The seed training set grown with reviewed ambiguous records."""
    return reviewed_training(spark, tables_dir, seed).select("rec_id", "category", "origin")


def write_add_reviewed_training(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Batch job: write the expanded training set."""
    reviewed_training(spark, tables_dir).write.parquet(out_dir)


def ambiguous_scored(spark: SparkSession, tables_dir: str, seed: int = sampling.DEFAULT_SEED) -> DataFrame:
    """Ambiguous weakly labelled records with model probabilities.

    They are kept, because queues compare a probability several times and
    sorting reads its input twice: each would label and score the corpus again.
    """
    model = training.saved_model(spark, tables_dir, seed)
    weak = labelling.weak_labelled(spark, tables_dir, keep=("title", "abstract"))
    amb = weak.where(F.col("label_status") == "ambiguous").select(
        "rec_id", "institution", "title", "abstract", "combined_text", "is_geo", "is_social"
    )
    return materialise(score(model, amb).drop("combined_text"))


def review_order() -> list[Column]:
    """Queue by queue, the surest records of the confident queue first, the least likely of the uncertain one."""
    p = F.col("prob_eee")
    return [F.col("queue"), F.when(F.col("queue") == "confident", -p).otherwise(p), F.col("rec_id")]


def review_queues(spark: SparkSession, tables_dir: str, seed: int = sampling.DEFAULT_SEED) -> DataFrame:
    """Confident and uncertain review queues of ambiguous records, in review order."""
    return reports.review_queues(ambiguous_scored(spark, tables_dir, seed)).orderBy(*review_order())


def write_review_queues(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Batch job: one review file (CSV, header) per queue, each in a folder of the queue's name.

    Only a queue of more than a million records is cut into several files,
    which list it in review order when read by name.
    """
    queues = materialise(reports.review_queues(ambiguous_scored(spark, tables_dir)))
    for q in ("confident", "uncertain"):
        csv_files.write_sorted_csv(queues.where(F.col("queue") == q), f"{out_dir.rstrip('/')}/{q}", review_order())


def unreviewed_uncertain(spark: SparkSession, tables_dir: str, seed: int = sampling.DEFAULT_SEED) -> DataFrame:
    """Uncertain-queue records nobody has reviewed yet."""
    queued = review_queues(spark, tables_dir, seed).where(F.col("queue") == "uncertain")
    named = named_reviews(spark, tables_dir).select("rec_id")
    return queued.join(named, on="rec_id", how="left_anti").select("rec_id", "institution", "title", "prob_eee")


def uncertainty_review_batch(spark: SparkSession, tables_dir: str, seed: int = sampling.DEFAULT_SEED) -> DataFrame:
    """The next 100 unreviewed ambiguous records the model is least sure about."""
    amb = ambiguous_scored(spark, tables_dir, seed)
    named = named_reviews(spark, tables_dir).select("rec_id")
    return reports.uncertainty_batch(amb.join(named, on="rec_id", how="left_anti"))


def write_uncertainty_review_batch(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Batch job: write the next review batch as CSV for the reviewers."""
    csv_files.write_csv(uncertainty_review_batch(spark, tables_dir), out_dir)


def round_progress(spark: SparkSession, tables_dir: str, imported: DataFrame | None = None) -> DataFrame:
    """Reviewed records, confirmed EEE share and labelled total per review round."""
    weak = labelling.weak_label_corpus(spark, tables_dir)
    revs = all_reviews(spark, tables_dir, imported)
    named = reviews.named_reviews(revs, tables.theses(spark, tables_dir), ("review_round",))
    return reviews.round_progress(named, weak, revs.select("review_round"))


# DuckDB statements of the same results, over views named like the tables.

_NAMED_SQL = """
WITH v AS (
  SELECT *, CASE lower(regexp_replace(verified_category, '^\\s+|\\s+$', '', 'g'))
              WHEN 'eee' THEN 'EEE' WHEN 'other' THEN 'other' END AS verdict
  FROM reviews
), valid AS (SELECT * FROM v WHERE verdict IS NOT NULL),
t AS (SELECT DISTINCT ON (rec_id) rec_id, doi, title FROM theses ORDER BY rec_id),
doi_named AS (
  SELECT valid.review_id, t.rec_id FROM valid JOIN t
    ON valid.rec_id IS NULL AND valid.doi IS NOT NULL AND t.doi IS NOT NULL
   AND lower(regexp_replace(valid.doi, '^\\s+|\\s+$', '', 'g')) = lower(regexp_replace(t.doi, '^\\s+|\\s+$', '', 'g'))
),
ids AS (
  SELECT review_id, rec_id FROM valid WHERE rec_id IS NOT NULL
  UNION ALL SELECT review_id, rec_id FROM doi_named
  UNION ALL SELECT valid.review_id, t.rec_id FROM valid JOIN t ON valid.title = t.title
   WHERE valid.rec_id IS NULL AND valid.review_id NOT IN (SELECT review_id FROM doi_named)
)
SELECT ids.rec_id, valid.review_id, valid.verdict, valid.reviewer, valid.review_round, valid.reviewed_at
FROM ids JOIN valid USING (review_id)
"""

CURRENT_REVIEW_LABELS_SQL = f"""
WITH n AS ({_NAMED_SQL})
SELECT rec_id, arg_max(verdict, (reviewed_at, review_id)) AS verified_category,
       arg_max(review_id, (reviewed_at, review_id)) AS review_id,
       max(reviewed_at) AS reviewed_at, count(*) AS n_reviews
FROM n GROUP BY rec_id
"""

REVIEW_CONFLICTS_SQL = f"""
WITH n AS ({_NAMED_SQL})
SELECT rec_id, count(*) FILTER (WHERE verdict = 'EEE') AS n_eee,
       count(*) FILTER (WHERE verdict = 'other') AS n_other,
       list_sort(list_distinct(list(reviewer))) AS reviewers
FROM n GROUP BY rec_id
HAVING count(*) FILTER (WHERE verdict = 'EEE') > 0 AND count(*) FILTER (WHERE verdict = 'other') > 0
"""

REVIEWER_AGREEMENT_SQL = f"""
WITH n AS ({_NAMED_SQL}),
p AS (SELECT reviewer, rec_id, arg_max(verdict, (reviewed_at, review_id)) AS v FROM n GROUP BY reviewer, rec_id),
j AS (
  SELECT a.reviewer AS reviewer_a, b.reviewer AS reviewer_b, a.v AS va, b.v AS vb
  FROM p a JOIN p b ON a.rec_id = b.rec_id AND a.reviewer < b.reviewer
),
g AS (
  SELECT reviewer_a, reviewer_b, count(*) AS n_shared, count(*) FILTER (WHERE va = vb) AS n_agree,
         avg(CASE WHEN va = 'EEE' THEN 1.0 ELSE 0.0 END) AS pa, avg(CASE WHEN vb = 'EEE' THEN 1.0 ELSE 0.0 END) AS pb
  FROM j GROUP BY reviewer_a, reviewer_b
)
SELECT reviewer_a, reviewer_b, n_shared, n_agree, n_agree / n_shared AS agreement,
       CASE WHEN pa * pb + (1 - pa) * (1 - pb) <> 1
            THEN (n_agree / n_shared - (pa * pb + (1 - pa) * (1 - pb))) / (1 - (pa * pb + (1 - pa) * (1 - pb))) END AS kappa
FROM g
"""

OVERRIDE_LABELS_SQL = f"""
WITH w AS ({labelling.WEAK_LABEL_CORPUS_SQL}), c AS ({CURRENT_REVIEW_LABELS_SQL})
SELECT w.rec_id, w.category AS weak_category, c.verified_category,
       coalesce(c.verified_category, w.category) AS category,
       CASE WHEN c.verified_category = 'EEE' THEN 'reviewed_positive'
            WHEN c.verified_category = 'other' THEN 'reviewed_negative' ELSE w.label_status END AS label_status,
       c.verified_category IS NOT NULL AS reviewed
FROM w LEFT JOIN c USING (rec_id)
"""

ROUND_PROGRESS_SQL = f"""
WITH n AS ({_NAMED_SQL}),
w AS ({labelling.WEAK_LABEL_CORPUS_SQL}),
nc AS (SELECT n.* FROM n WHERE rec_id IN (SELECT rec_id FROM w)),
per AS (SELECT review_round, rec_id, arg_max(verdict, (reviewed_at, review_id)) AS v FROM nc GROUP BY 1, 2),
r AS (SELECT DISTINCT review_round FROM reviews),
first AS (SELECT rec_id, min(review_round) AS fr FROM nc GROUP BY rec_id)
SELECT r.review_round,
  (SELECT count(*) FROM per WHERE per.review_round = r.review_round) AS n_reviewed,
  (SELECT count(*) FROM per WHERE per.review_round = r.review_round AND v = 'EEE') AS n_confirmed,
  (SELECT CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE v = 'EEE') / count(*) END
     FROM per WHERE per.review_round = r.review_round) AS confirmed_share,
  (SELECT count(*) FROM w LEFT JOIN first USING (rec_id)
    WHERE w.category IS NOT NULL OR first.fr <= r.review_round) AS labelled_total
FROM r
"""
