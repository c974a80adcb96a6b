from __future__ import annotations

import os

from pyspark.sql import functions as F

from sylva.functions.text import resolve_degree
from sylva.plans import cleaning, corpus, exports


def test_corpus_holds_every_source(spark, tables_dir, scratch):
    found = corpus.build_full_corpus(spark, tables_dir).cache()
    counts = {r.source: r["count"] for r in found.groupBy("source").count().collect()}
    assert counts["harvest"] == cleaning.clean_theses(spark, tables_dir).count()
    assert counts["export"] == exports.clean_exports(spark, tables_dir).count()
    assert found.select("source", "source_key").distinct().count() == found.count()
    raw = corpus.page_records(spark, tables_dir)
    kept = raw.where(resolve_degree(F.col("degree")).isNotNull())
    assert counts.get("details", 0) + counts.get("table", 0) == kept.count()
    stored = found.where(F.col("source").isin("details", "table"))
    assert stored.where("institution like '%/%' or institution_fullname is not null").count() == 0
    dropped = corpus.dropped_for_degree(spark, tables_dir).groupBy("source").agg(F.sum("dropped_degree").alias("n")).collect()
    pages = sum(r.n for r in dropped if r.source in ("details", "table"))
    assert pages == raw.count() - kept.count()
    out = os.path.join(scratch, f"corpus-{os.path.basename(tables_dir)}")
    corpus.write_full_corpus(spark, tables_dir, out)
    assert spark.read.parquet(out).count() == found.count()
