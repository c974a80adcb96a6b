"""Stages of the corpus pipeline on documents whose ids are null or repeated."""

from __future__ import annotations

from collections import Counter

from corpus_pipeline import drop_benchmark_leaks, drop_near_duplicates


def test_stages_drop_rows_not_ids(spark, make_docs, tmp_path):
    copied, other, item = (" ".join(f"{name}{i}" for i in range(40)) for name in ("copied", "other", "item"))
    docs = make_docs([(None, copied), (9, copied), (5, copied), (5, copied), (9, other), (None, item), (None, item)])
    kept = drop_near_duplicates(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert Counter((r["doc_id"], r["text"]) for r in kept.collect()) == Counter([(5, copied), (9, other), (None, item)])
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = make_docs([(None, f"see {item}"), (9, item), (9, other), (None, copied)])
    clean = drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert Counter((r["doc_id"], r["text"]) for r in clean.collect()) == Counter([(9, other), (None, copied)])
