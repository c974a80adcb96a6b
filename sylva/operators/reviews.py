"""Human review verdicts: validation, record resolution and current verdicts.

A review is valid when its verdict, trimmed and lower-cased, is 'eee' or
'other'.  It names its ``rec_id`` when it has one; otherwise every record
with the same DOI (trimmed, ignoring case); otherwise every record with
exactly the same title.  A title can be shared by many records and many
reviews, so jobs that need only the latest verdicts have the reviews of a
title reduced before they meet its records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sylva.functions.text import strip_ws

REVIEW_COLUMNS = ["review_id", "verdict", "reviewer", "review_round", "reviewed_at"]


def verdict(raw: Column) -> Column:
    norm = F.lower(strip_ws(raw))
    return F.when(norm == "eee", F.lit("EEE")).when(norm == "other", F.lit("other"))


def valid_reviews(reviews: DataFrame) -> DataFrame:
    return reviews.withColumn("verdict", verdict(F.col("verified_category"))).where(F.col("verdict").isNotNull())


def latest_reviews(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The latest review per ``keys`` (ties to the greatest review id), with ``n_reviews`` added up."""
    others = [c for c in REVIEW_COLUMNS if c not in keys]
    latest = F.max_by(F.struct(*others), F.struct("reviewed_at", "review_id")).alias("_latest")
    return rows.groupBy(*keys).agg(latest, F.sum("n_reviews").alias("n_reviews")).select(*keys, "_latest.*", "n_reviews")


def named_reviews(reviews: DataFrame, theses: DataFrame, per: tuple[str, ...] | None = None) -> DataFrame:
    """One row per (valid review, record it names), or only the latest review per record and value of ``per``.

    ``n_reviews`` is the number of reviews that a row stands for.  With
    ``per``, the reviews of one DOI or title are reduced before the join, so
    the join gives no row for every pair of a review and a record.

    Whether a review's DOI names any record is decided by a semi/anti join
    against the distinct record DOIs, so without ``per`` the same plan also
    runs with the reviews arriving as a stream (stream-static joins only).
    """

    def reduced(rows: DataFrame, key: str) -> DataFrame:
        return rows if per is None else latest_reviews(rows, [key, *per])

    columns = [*REVIEW_COLUMNS, "n_reviews", "rec_id"]
    valid = valid_reviews(reviews).withColumn("n_reviews", F.lit(1).cast("bigint"))
    direct = reduced(valid.where(F.col("rec_id").isNotNull()), "rec_id").select(columns)
    loose = (
        valid.where(F.col("rec_id").isNull())
        .drop("rec_id")
        .withColumn("doi_key", F.lower(strip_ws(F.col("doi"))))
    )
    records = theses.select("rec_id", "doi", "title").dropDuplicates(["rec_id"])
    record_dois = records.where(F.col("doi").isNotNull()).select(
        "rec_id", F.lower(strip_ws(F.col("doi"))).alias("doi_key")
    )
    known = record_dois.select("doi_key").distinct()
    by_doi = (
        reduced(loose.join(known, on="doi_key", how="left_semi"), "doi_key")
        .join(record_dois, on="doi_key", how="inner")
        .select(columns)
    )
    record_titles = records.where(F.col("title").isNotNull()).select("rec_id", "title")
    by_title = (
        reduced(loose.join(known, on="doi_key", how="left_anti").where(F.col("title").isNotNull()), "title")
        .join(record_titles, on="title", how="inner")
        .select(columns)
    )
    named = direct.unionByName(by_doi).unionByName(by_title)
    return named if per is None else latest_reviews(named, ["rec_id", *per])


def check_finished(reviews: DataFrame, theses: DataFrame) -> DataFrame:
    """Verdict, number of records named and status of every review, usable or not.

    The status is ``no_verdict``, ``unmatched`` (no thesis is named) or
    ``accepted``.  Records are counted per DOI and title before the join, so
    a title that many theses share stays one row.
    """
    records = theses.select("rec_id", "doi", "title").dropDuplicates(["rec_id"])
    doi_key = F.lower(strip_ws(F.col("doi")))
    by_doi = records.where("doi IS NOT NULL").groupBy(doi_key.alias("doi_key")).agg(F.count(F.lit(1)).alias("_n_doi"))
    by_title = records.where("title IS NOT NULL").groupBy("title").agg(F.count(F.lit(1)).alias("_n_title"))
    counted = (
        reviews.withColumn("doi_key", doi_key)
        .join(records.select("rec_id", F.lit(1).alias("_n_id")), on="rec_id", how="left")
        .join(by_doi, on="doi_key", how="left")
        .join(by_title, on="title", how="left")
    )
    named = F.when(F.col("rec_id").isNotNull(), F.col("_n_id")).otherwise(F.coalesce("_n_doi", "_n_title"))
    checked = counted.withColumn("verdict", verdict(F.col("verified_category"))).withColumn(
        "n_records", F.coalesce(named, F.lit(0)).cast("bigint")
    )
    status = (
        F.when(F.col("verdict").isNull(), F.lit("no_verdict"))
        .when(F.col("n_records") == 0, F.lit("unmatched"))
        .otherwise(F.lit("accepted"))
    )
    return checked.select(
        "review_id", "rec_id", "title", "doi", "reviewer", "review_round", "reviewed_at", "verdict", "n_records",
        status.alias("status"),
    )


def current_verdicts(named: DataFrame) -> DataFrame:
    """Latest valid verdict per record (ties to the greatest review id), with the review count."""
    order = F.struct("reviewed_at", "review_id")
    latest = named.groupBy("rec_id").agg(
        F.max_by(F.struct("verdict", "review_id", "reviewed_at"), order).alias("w"),
        F.sum("n_reviews").alias("n_reviews"),
    )
    return latest.select(
        "rec_id",
        F.col("w.verdict").alias("verified_category"),
        F.col("w.review_id").alias("review_id"),
        F.col("w.reviewed_at").alias("reviewed_at"),
        F.col("n_reviews").cast("bigint"),
    )


def conflicts(named: DataFrame) -> DataFrame:
    """Records with at least one EEE and one other verdict."""
    return (
        named.groupBy("rec_id")
        .agg(
            *[
                F.coalesce(F.sum(F.when(F.col("verdict") == of, F.col("n_reviews"))), F.lit(0)).alias(name)
                for of, name in (("EEE", "n_eee"), ("other", "n_other"))
            ],
            F.array_sort(F.collect_set("reviewer")).alias("reviewers"),
        )
        .where((F.col("n_eee") > 0) & (F.col("n_other") > 0))
        .select("rec_id", F.col("n_eee").cast("bigint"), F.col("n_other").cast("bigint"), "reviewers")
    )


def reviewer_agreement(named: DataFrame) -> DataFrame:
    """Per reviewer pair: shared records, agreement and Cohen's kappa.

    Each reviewer's verdict on a record is their latest one.  Pairs are
    formed per record among the reviewers of that record (a handful of
    people), never across records.
    """
    per = named.groupBy("reviewer", "rec_id").agg(
        F.max_by(F.col("verdict"), F.struct("reviewed_at", "review_id")).alias("v")
    )
    a = per.select(F.col("reviewer").alias("reviewer_a"), "rec_id", F.col("v").alias("va"))
    b = per.select(F.col("reviewer").alias("reviewer_b"), "rec_id", F.col("v").alias("vb"))
    pairs = a.join(b, on="rec_id").where(F.col("reviewer_a") < F.col("reviewer_b"))
    agg = pairs.groupBy("reviewer_a", "reviewer_b").agg(
        F.count(F.lit(1)).alias("n_shared"),
        F.count_if(F.col("va") == F.col("vb")).alias("n_agree"),
        F.avg((F.col("va") == "EEE").cast("double")).alias("pa"),
        F.avg((F.col("vb") == "EEE").cast("double")).alias("pb"),
    )
    po = F.col("n_agree") / F.col("n_shared")
    pe = F.col("pa") * F.col("pb") + (F.lit(1.0) - F.col("pa")) * (F.lit(1.0) - F.col("pb"))
    return agg.select(
        "reviewer_a",
        "reviewer_b",
        F.col("n_shared").cast("bigint"),
        F.col("n_agree").cast("bigint"),
        po.alias("agreement"),
        F.when(pe != F.lit(1.0), (po - pe) / (F.lit(1.0) - pe)).alias("kappa"),
    )


def override(weak: DataFrame, current: DataFrame) -> DataFrame:
    """Verified verdicts win over provisional labels."""
    joined = weak.select("rec_id", F.col("category").alias("weak_category"), "label_status").join(
        current.select("rec_id", "verified_category"), on="rec_id", how="left"
    )
    reviewed = F.col("verified_category").isNotNull()
    return joined.select(
        "rec_id",
        "weak_category",
        "verified_category",
        F.coalesce(F.col("verified_category"), F.col("weak_category")).alias("category"),
        F.when(reviewed & (F.col("verified_category") == "EEE"), F.lit("reviewed_positive"))
        .when(reviewed, F.lit("reviewed_negative"))
        .otherwise(F.col("label_status"))
        .alias("label_status"),
        reviewed.alias("reviewed"),
    )


def round_progress(named: DataFrame, weak: DataFrame, rounds: DataFrame) -> DataFrame:
    """Per review round: records reviewed, share confirmed EEE, running labelled total.

    ``rounds`` lists the review rounds to report.  Only clean records (rows
    of ``weak``) count.  The labels are read once: every record adds what it
    counts for to the sums of its rounds, which are a handful of rows.
    """
    per_round = latest_reviews(named, ["rec_id", "review_round"])
    verdicts = per_round.groupBy("rec_id").agg(F.collect_list(F.struct("review_round", "verdict")).alias("_verdicts"))
    status = weak.select("rec_id", F.col("category").isNotNull().alias("_labelled")).join(verdicts, on="rec_id", how="left")
    counts = ["n_labelled", "n_new", "n_reviewed", "n_confirmed"]

    def adds(review_round: Column, *values: Column | int) -> Column:
        named_values = [(F.lit(v) if isinstance(v, int) else v.cast("int")).alias(c) for c, v in zip(counts, values)]
        return F.struct(review_round.cast("int").alias("review_round"), *named_values)

    first = F.array_min("_verdicts.review_round")
    reviewed = F.transform(
        F.coalesce("_verdicts", F.array().cast("array<struct<review_round:int,verdict:string>>")),
        lambda v: adds(v["review_round"], 0, 0, 1, v["verdict"] == "EEE"),
    )
    record = F.when(F.col("_labelled"), adds(F.lit(None), 1, 0, 0, 0)).otherwise(adds(first, 0, first.isNotNull(), 0, 0))
    sums = status.select(F.explode(F.concat(F.array(record), reviewed)).alias("of")).select("of.*")
    sums = sums.groupBy("review_round").agg(*[F.sum(c).alias(c) for c in counts])
    listed = rounds.select(F.col("review_round").cast("int")).distinct().select("review_round", *[F.lit(0).alias(c) for c in counts])
    # rounds are a handful of rows, so these windows stay tiny
    upto = Window.orderBy("review_round").rowsBetween(Window.unboundedPreceding, 0)
    total = sums.unionByName(listed).groupBy("review_round").agg(*[F.sum(c).alias(c) for c in counts]).withColumn(
        "labelled_total", F.sum("n_labelled").over(Window.partitionBy()) + F.sum("n_new").over(upto)
    )
    return total.where(F.col("review_round").isNotNull()).select(
        "review_round",
        "n_reviewed",
        "n_confirmed",
        F.when(F.col("n_reviewed") > 0, F.col("n_confirmed") / F.col("n_reviewed")).alias("confirmed_share"),
        "labelled_total",
    )
