"""Structured Streaming jobs that keep derived tables current as rows arrive.

Sources are file streams over the harvest (and review) tables; every new
file is processed once, in arrival order, and progress lives in a
checkpoint folder below the shared work folder, so a stopped job resumes
where it left off.

Two sink patterns are used:

* Append-only results (clean records, weak labels, scores) go to the
  Parquet file sink, which is exactly-once: a batch replayed after a crash
  is not written twice.  Repeated harvest rows are removed by streaming
  ``dropDuplicates`` on ``rec_id`` without a watermark, so a late row is
  never dropped and a repeated one never added.
* Results that change in place (latest version per thesis, counts per
  month, current verdicts) run as streaming aggregations in update mode.
  Each micro-batch's updated rows are written by ``foreachBatch`` to a
  change log partitioned by batch id (overwriting that batch's partition,
  so replays are idempotent); the current table is the last change of
  every key.  The aggregations themselves are order-insensitive (latest by
  timestamp, distinct counts), so late rows never replace newer ones.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.functions.text import (
    combine_text,
    firstname_lastname,
    record_identity,
    record_year,
    resolve_degree,
    strip_date_prefix,
)
from sylva.operators import cleaning, labels, reviews
from sylva.operators.model import predicted, score
from sylva.plans.sampling import DEFAULT_SEED
from sylva.plans.training import saved_model, store_path
from sylva.session import file_status, input_snapshot, qualified_path, workspace_path
from sylva.sources import tables


def stream_source(spark: SparkSession, tables_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """A file stream over one input table (a folder of files, or a single file)."""
    path = tables.table_path(tables_dir, name)
    found = file_status(spark, path)
    if found is None:
        path = path.removesuffix(".parquet")
    elif found.isFile():  # a file stream reads folders or patterns only
        path = f"{tables_dir.rstrip('/')}/[{name[0]}]{name[1:]}.parquet"
    reader = spark.readStream.schema(tables.SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def stream_home(spark: SparkSession, job: str, tables_dir: str, table: str = "theses", *more: str) -> str:
    """Checkpoint and output folder of one job over one input table and whatever ``more`` its rows depend on.

    A table that is a folder grows by new files, which the job adds to its
    output.  A table that is a single file can only be replaced, and then
    the job starts afresh in another folder.
    """
    state, path = [qualified_path(spark, tables_dir), *more], tables.table_path(tables_dir, table)
    found = file_status(spark, path)
    if found is not None and found.isFile():
        state.append(input_snapshot(spark, [path]))
    return workspace_path(spark, "streams", f"{job}-{hashlib.sha1(repr(state).encode()).hexdigest()[:16]}")


def _run(writer, checkpoint: str, once: bool = True):
    q = writer.option("checkpointLocation", checkpoint)
    q = q.trigger(availableNow=True) if once else q
    query = q.start()
    if once:
        query.awaitTermination()
    return query


# ------------------------------------------------------------ change logs


def write_changes(batch: DataFrame, batch_id: int, path: str) -> None:
    """Add one micro-batch's updated rows to a change log as partition ``batch_id``.

    A batch that is run again after a failure has the same rows, so a second
    copy of them changes nothing for ``current_from_changes``.
    """
    batch.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint")).write.mode("append").partitionBy("batch_id").parquet(path)


def current_from_changes(spark: SparkSession, path: str, keys: list[str], schema_cols: list[str]) -> DataFrame:
    """The latest change of every key in a change log."""
    log = spark.read.parquet(path)
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*[c for c in schema_cols if c not in keys]), F.col("batch_id")).alias("_r"))
    return latest.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in schema_cols if c not in keys]).select(*schema_cols)


# ------------------------------------------------------------------- jobs


def incremental_clean(spark: SparkSession, tables_dir: str, home: str, once: bool = True, max_files: int | None = None):
    """Keep the clean table current: dedupe by record id, clean, append per institution."""
    raw = stream_source(spark, tables_dir, "theses", max_files)
    clean = cleaning.clean_records(raw, tables.institutions(spark, tables_dir))
    writer = clean.writeStream.format("parquet").partitionBy("institution").option("path", f"{home}/table")
    return _run(writer, f"{home}/checkpoint", once)


def incremental_clean_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean records maintained by the streaming job, after draining the input."""
    home = stream_home(spark, "clean", tables_dir)
    incremental_clean(spark, tables_dir, home)
    return spark.read.parquet(f"{home}/table").select(*cleaning.CLEAN_COLUMNS)


LATEST_COLUMNS = [*cleaning.CLEAN_COLUMNS, "identity"]


def latest_versions_job(spark: SparkSession, tables_dir: str, home: str, once: bool = True, max_files: int | None = None):
    """Current version per thesis identity, merged batch by batch."""
    raw = stream_source(spark, tables_dir, "theses", max_files)
    resolved = cleaning.with_institution(raw).withColumn("degree", resolve_degree(F.col("degree")))
    kept = resolved.where(F.col("degree").isNotNull()).withColumn(
        "identity", record_identity(F.col("doi"), F.col("url"), F.col("rec_id"))
    )
    shaped = (
        kept.withColumn("author", strip_date_prefix(F.col("authors")))
        .withColumn("firstname_lastname", firstname_lastname(F.col("author")))
        .withColumn("year", record_year(F.col("pub_date"), F.col("authors")))
        .withColumn("department", F.col("program"))
    )
    enriched = cleaning.enrich_institution(shaped, tables.institutions(spark, tables_dir))
    cols = cleaning.CLEAN_COLUMNS
    latest = enriched.groupBy("identity").agg(
        F.max_by(F.struct(*cols), F.struct("harvested_at", "rec_id")).alias("r")
    ).select(*[F.col(f"r.{c}").alias(c) for c in cols], "identity")
    changes = f"{home}/changes"
    writer = latest.writeStream.outputMode("update").foreachBatch(lambda b, i: write_changes(b, i, changes))
    return _run(writer, f"{home}/checkpoint", once)


def latest_records_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current version of every thesis maintained by the streaming job."""
    home = stream_home(spark, "latest", tables_dir)
    latest_versions_job(spark, tables_dir, home)
    return current_from_changes(spark, f"{home}/changes", ["identity"], LATEST_COLUMNS)


def monthly_counts_job(spark: SparkSession, tables_dir: str, home: str, once: bool = True, max_files: int | None = None):
    """Distinct harvested records per institution and harvest month."""
    raw = stream_source(spark, tables_dir, "theses", max_files)
    distinct = raw.select("rec_id", "file_name", "harvested_at").dropDuplicates(["rec_id"])
    counts = (
        cleaning.with_institution(distinct)
        .withColumn("month", F.trunc(F.to_utc_timestamp("harvested_at", F.current_timezone()), "month"))
        .groupBy("institution", "month")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    )
    changes = f"{home}/changes"
    writer = counts.writeStream.outputMode("update").foreachBatch(lambda b, i: write_changes(b, i, changes))
    return _run(writer, f"{home}/checkpoint", once)


def harvest_monthly_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Harvested records per institution and month, maintained by the streaming job."""
    home = stream_home(spark, "monthly", tables_dir)
    monthly_counts_job(spark, tables_dir, home)
    return current_from_changes(spark, f"{home}/changes", ["institution", "month"], ["institution", "month", "n"])


def weak_label_job(spark: SparkSession, tables_dir: str, home: str, once: bool = True, max_files: int | None = None):
    """Clean and weakly label arriving harvest rows; append to the labelled table."""
    raw = stream_source(spark, tables_dir, "theses", max_files)
    clean = cleaning.clean_records(raw, tables.institutions(spark, tables_dir))
    rules = labels.load_rules(tables.lexicon(spark, tables_dir))
    labelled = labels.weak_labels(clean, rules).select(*labels.WEAK_LABEL_COLUMNS)
    writer = labelled.writeStream.format("parquet").option("path", f"{home}/table")
    return _run(writer, f"{home}/checkpoint", once)


def weak_label_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weakly labelled corpus maintained by the streaming job."""
    home = stream_home(spark, "weak", tables_dir)
    weak_label_job(spark, tables_dir, home)
    return spark.read.parquet(f"{home}/table").select(*labels.WEAK_LABEL_COLUMNS)


SCORED_COLUMNS = [*cleaning.CLEAN_COLUMNS, "prob_eee", "category"]


def score_job(
    spark: SparkSession, tables_dir: str, model: PipelineModel, home: str, once: bool = True, max_files: int | None = None
):
    """Classify arriving clean records with a model loaded once for the run."""
    raw = stream_source(spark, tables_dir, "theses", max_files)
    clean = cleaning.clean_records(raw, tables.institutions(spark, tables_dir))
    docs = clean.withColumn("combined_text", combine_text(F.col("title"), F.col("abstract")))
    scored = score(model, docs).drop("combined_text").withColumn("category", predicted(F.col("prob_eee")))
    writer = scored.select(*SCORED_COLUMNS).writeStream.format("parquet").partitionBy("institution").option(
        "path", f"{home}/table"
    )
    return _run(writer, f"{home}/checkpoint", once)


def score_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classified records maintained by the streaming job with the saved model."""
    home = stream_home(spark, "score", tables_dir, "theses", store_path(spark, tables_dir, DEFAULT_SEED))
    score_job(spark, tables_dir, saved_model(spark, tables_dir), home)
    return spark.read.parquet(f"{home}/table").select(*SCORED_COLUMNS)


VERDICT_COLUMNS = ["rec_id", "verified_category", "review_id", "reviewed_at", "n_reviews"]


def review_verdicts_job(spark: SparkSession, tables_dir: str, home: str, once: bool = True, max_files: int | None = None):
    """Current verdict per record as reviews arrive (latest review wins, whatever the arrival order)."""
    revs = stream_source(spark, tables_dir, "reviews", max_files)
    named = reviews.named_reviews(revs, tables.theses(spark, tables_dir))
    current = reviews.current_verdicts(named)
    changes = f"{home}/changes"
    writer = current.writeStream.outputMode("update").foreachBatch(lambda b, i: write_changes(b, i, changes))
    return _run(writer, f"{home}/checkpoint", once)


def review_labels_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current review verdicts maintained by the streaming job."""
    home = stream_home(spark, "verdicts", tables_dir, "reviews")
    review_verdicts_job(spark, tables_dir, home)
    return current_from_changes(spark, f"{home}/changes", ["rec_id"], VERDICT_COLUMNS)
