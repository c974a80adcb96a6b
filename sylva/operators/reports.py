"""Aggregate reports over clean, labelled and scored records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sylva.functions.text import strip_ws
from sylva.functions.unicode import nfkc

THRESHOLDS = [round(0.05 * i, 2) for i in range(1, 20)]


def class_summary(scored: DataFrame) -> DataFrame:
    """EEE and other counts and percentages per institution plus a total row."""
    rolled = scored.rollup("institution").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("category") == "EEE").alias("n_eee"),
        F.count_if(F.col("category") == "other").alias("n_other"),
    )
    return rolled.select(
        "institution",
        F.col("n").cast("bigint"),
        F.col("n_eee").cast("bigint"),
        F.col("n_other").cast("bigint"),
        (F.lit(100.0) * F.col("n_eee") / F.col("n")).alias("pct_eee"),
        (F.lit(100.0) * F.col("n_other") / F.col("n")).alias("pct_other"),
    )


def eee_share_trend(scored: DataFrame) -> DataFrame:
    """Share classified EEE per institution and year (null year is its own group)."""
    return scored.groupBy("institution", "year").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.count_if(F.col("category") == "EEE").cast("bigint").alias("n_eee"),
    ).withColumn("share_eee", F.col("n_eee") / F.col("n"))


def institution_year_rollup(clean: DataFrame) -> DataFrame:
    """Counts by institution, year and degree with subtotals and a grand total.

    ``rollup`` computes all four levels in one aggregation; ``grouping_id``
    tells a subtotal from a null year.
    """
    rolled = clean.rollup("institution", "year", "degree").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), F.grouping_id().alias("gid")
    )
    level = (
        F.when(F.col("gid") == 0, F.lit("institution_year_degree"))
        .when(F.col("gid") == 1, F.lit("institution_year"))
        .when(F.col("gid") == 3, F.lit("institution"))
        .otherwise(F.lit("all"))
    )
    return rolled.select(level.alias("level"), "institution", "year", "degree", "n")


def distinct_authors_approx(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct author names per institution."""
    return clean.groupBy("institution").agg(
        F.approx_count_distinct("firstname_lastname", rsd).cast("bigint").alias("approx_authors"),
        F.count(F.lit(1)).cast("bigint").alias("n_records"),
    )


def abstract_length_quantiles(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile abstract length in words, per institution.

    ``percentile_approx`` keeps a bounded summary per group, so a large
    institution is never sorted in one task; with this accuracy the rank
    error is far below one percent of the group size.
    """
    words = F.size(F.split(strip_ws(F.col("abstract")), r"\s+"))
    n_words = F.when(strip_ws(F.col("abstract")) == "", F.lit(0)).otherwise(words)
    with_len = clean.where(F.col("abstract").isNotNull()).select("institution", n_words.alias("w"))
    q = F.percentile_approx("w", [0.5, 0.9, 0.99], accuracy)
    agg = with_len.groupBy("institution").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), F.max("w").cast("int").alias("max_words"), q.alias("q")
    )
    return agg.select(
        "institution",
        "n",
        "max_words",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def top_terms_by_institution(tokens: DataFrame, clean: DataFrame | None = None, top: int = 20) -> DataFrame:
    """Each institution's most widespread terms by document frequency.

    ``tokens`` has a row per record and term, with the record's
    ``institution``; without that column, ``clean`` gives it by ``rec_id``.
    """
    if clean is not None:
        tokens = tokens.join(clean.select("rec_id", "institution"), on="rec_id")
    per = tokens.groupBy("institution", "term").agg(F.count(F.lit(1)).cast("bigint").alias("n_docs"))
    w = Window.partitionBy("institution").orderBy(F.col("n_docs").desc(), F.col("term").asc())
    return (
        per.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= top)
        .select("institution", "rank", "term", "n_docs")
    )


def author_name_index(latest: DataFrame) -> DataFrame:
    """Theses per normalised author name and institution, with first and last year."""
    named = latest.where(F.col("firstname_lastname").isNotNull() & (F.col("firstname_lastname") != ""))
    return named.groupBy("firstname_lastname", "institution").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_theses"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )


def duplicate_titles(latest: DataFrame) -> DataFrame:
    """Normalised titles held by two or more thesis identities."""
    folded = F.lower(nfkc(F.col("title")))
    norm_title = strip_ws(F.regexp_replace(folded, r"(?U)\s+", " "))
    norm = latest.select("rec_id", "institution", norm_title.alias("norm_title"))
    grouped = norm.where(F.col("norm_title").isNotNull() & (F.col("norm_title") != "")).groupBy("norm_title").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_records"),
        F.count_distinct("institution").cast("bigint").alias("n_institutions"),
        F.array_sort(F.collect_list("rec_id")).alias("rec_ids"),
    )
    return grouped.where(F.col("n_records") >= 2)


def joined_truth(scored: DataFrame, current: DataFrame) -> DataFrame:
    """Scored clean records that also have a current verdict."""
    return scored.select("rec_id", "prob_eee", "category").join(
        current.select("rec_id", F.col("verified_category").alias("truth")), on="rec_id", how="inner"
    )


def confusion(truth: DataFrame, spark) -> DataFrame:
    """All four (truth, predicted) cells, zero when empty."""
    cells = spark.createDataFrame(
        [("EEE", "EEE"), ("EEE", "other"), ("other", "EEE"), ("other", "other")], "truth string, predicted string"
    )
    counts = truth.groupBy("truth", F.col("category").alias("predicted")).agg(F.count(F.lit(1)).alias("n"))
    return cells.join(counts, on=["truth", "predicted"], how="left").select(
        "truth", "predicted", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )


def threshold_sweep(truth: DataFrame, spark, thresholds: list[float] = THRESHOLDS) -> DataFrame:
    """Precision and recall at each cut-off (predicted EEE when prob >= t).

    One aggregation computes the confusion counts of every threshold as
    conditional sums, so the records are read once.
    """
    y = F.col("truth") == "EEE"
    aggs = []
    for i, t in enumerate(thresholds):
        p = F.col("prob_eee") >= F.lit(t)
        aggs += [
            F.count_if(y & p).alias(f"tp{i}"),
            F.count_if(~y & p).alias(f"fp{i}"),
            F.count_if(y & ~p).alias(f"fn{i}"),
            F.count_if(~y & ~p).alias(f"tn{i}"),
        ]
    wide = truth.agg(*aggs)
    stack = ", ".join(f"{t}D, tp{i}, fp{i}, fn{i}, tn{i}" for i, t in enumerate(thresholds))
    long = wide.selectExpr(f"stack({len(thresholds)}, {stack}) as (threshold, tp, fp, fn, tn)")
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return long.select(
        F.col("threshold").cast("double"),
        tp.cast("bigint").alias("tp"),
        fp.cast("bigint").alias("fp"),
        fn.cast("bigint").alias("fn"),
        F.col("tn").cast("bigint").alias("tn"),
        F.when(tp + fp > 0, tp / (tp + fp)).alias("precision"),
        F.when(tp + fn > 0, tp / (tp + fn)).alias("recall"),
    )


def calibration_bins(truth: DataFrame) -> DataFrame:
    """Mean predicted probability against the reviewed EEE share in ten bins."""
    b = F.least(F.floor(F.col("prob_eee") * 10), F.lit(9)).cast("int")
    return truth.groupBy(b.alias("bin")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg("prob_eee").alias("mean_prob"),
        F.avg((F.col("truth") == "EEE").cast("double")).alias("share_eee"),
    )


def weak_vs_model(weak: DataFrame, scored: DataFrame) -> DataFrame:
    """Provisional label status against model category."""
    return (
        weak.select("rec_id", "label_status")
        .join(scored.select("rec_id", "category"), on="rec_id")
        .groupBy("label_status", "category")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    )


def apply_threshold(scored: DataFrame, threshold: float) -> DataFrame:
    """Custom cut-off: EEE when prob >= threshold."""
    return scored.select(
        "rec_id",
        "prob_eee",
        F.lit(float(threshold)).alias("threshold"),
        F.when(F.col("prob_eee") >= F.lit(float(threshold)), F.lit("EEE")).otherwise(F.lit("other")).alias(
            "custom_class"
        ),
    )


def review_queues(ambiguous_scored: DataFrame) -> DataFrame:
    """Confident (either class >= 0.8) and uncertain (0.2 < p < 0.8) queues."""
    p = F.col("prob_eee")
    queue = (
        F.when((p >= 0.8) | (F.lit(1.0) - p >= 0.8), F.lit("confident"))
        .when((p > 0.2) & (p < 0.8), F.lit("uncertain"))
    )
    return (
        ambiguous_scored.withColumn("queue", queue)
        .where(F.col("queue").isNotNull())
        .select(
            "rec_id",
            "institution",
            "title",
            "abstract",
            F.round(p, 3).alias("prob_eee"),
            F.when(p > 0.5, F.lit("EEE")).otherwise(F.lit("other")).alias("predicted_class"),
            "queue",
            "is_geo",
            "is_social",
        )
    )


def uncertainty_batch(candidates: DataFrame, size: int = 100) -> DataFrame:
    """The ``size`` records closest to 0.5, ties by record id (a bounded top-k)."""
    dist = F.abs(F.col("prob_eee") - F.lit(0.5))
    top = candidates.orderBy(dist.asc(), F.col("rec_id").asc()).limit(size)
    w = Window.orderBy(F.abs(F.col("prob_eee") - F.lit(0.5)).asc(), F.col("rec_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "rec_id", "prob_eee", "title")
