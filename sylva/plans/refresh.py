"""Refresh entry point: clean the current harvest, score it, upsert the classified table.

Usage::

    spark-submit -m sylva.plans.refresh --tables <input folder> \\
        --model <saved pipeline folder> --out <classified table folder> \\
        [--csv <new folder for one CSV file per institution>]

The classified table is partitioned by institution.  Every run recomputes
the classification of the whole current harvest with the given model and
writes it as a new version, which replaces exactly the institutions that it
holds when ``classified_table`` reads the table.  So a rerun on unchanged
input leaves the table unchanged, new harvest rows add or replace only their
records, and a run stopped midway and started again ends in the same table.  The per-institution EEE and
other counts are returned and printed.
"""

from __future__ import annotations

import argparse
import hashlib
import os
from copy import deepcopy

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from sylva.operators.cleaning import CLEAN_SCHEMA
from sylva.operators.reports import class_summary
from sylva.plans import cleaning, sampling, training
from sylva.session import workspace_path
from sylva.sources import versions
from sylva.sources.csv_files import write_csv_per_value

SCORED_SCHEMA = deepcopy(CLEAN_SCHEMA).add("prob_eee", "double").add("category", "string")


def refresh(spark: SparkSession, tables_dir: str, model_path: str, out_dir: str) -> DataFrame:
    """Clean, score and upsert; returns EEE and other counts per institution."""
    model = PipelineModel.load(model_path)
    scored = training.score_clean(model, cleaning.clean_theses(spark, tables_dir)).select(*SCORED_SCHEMA.fieldNames())
    written = versions.write_version(scored, out_dir)
    return class_summary(spark.read.schema(SCORED_SCHEMA).parquet(written))


def classified_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The classified records as the refresh runs left them."""
    return versions.read_latest(spark, out_dir, SCORED_SCHEMA)


def refresh_classified_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The classified table after a refresh run with the saved seed model."""
    training.train_classifier(spark, tables_dir)
    model_path = os.path.join(training.store_path(spark, tables_dir, sampling.DEFAULT_SEED), "pipeline")
    digest = hashlib.sha1(os.path.abspath(tables_dir).encode()).hexdigest()[:16]
    out_dir = workspace_path(spark, "classified", digest)
    refresh(spark, tables_dir, model_path, out_dir)
    return classified_table(spark, out_dir)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--tables", required=True, help="folder holding the input tables")
    parser.add_argument("--model", required=True, help="saved classifier pipeline")
    parser.add_argument("--out", required=True, help="classified table folder")
    parser.add_argument("--csv", help="new folder for the classified records as one CSV file per institution")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("sylva-refresh").getOrCreate()
    refresh(spark, args.tables, args.model, args.out).show(1000, truncate=False)
    if args.csv:
        write_csv_per_value(classified_table(spark, args.out), "institution", args.csv)


if __name__ == "__main__":
    main()
