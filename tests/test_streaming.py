from __future__ import annotations

import os
import shutil
import tempfile
import time

import pyarrow.parquet as pq
import pytest
from compare import spark_rows

from sylva.operators import cleaning, labels, reviews
from sylva.plans import cleaning as clean_plans
from sylva.plans import labelling
from sylva.sources import tables
from sylva.streaming import harvest


def _staged(tables_dir: str, name: str, pieces: int):
    """A fresh input folder whose ``name`` table is split, in storage order, into pieces."""
    root = tempfile.mkdtemp(prefix="sylva-stream-in-")
    for other in ("institutions", "lexicon", "theses", "reviews"):
        if other != name:
            shutil.copy(os.path.join(tables_dir, f"{other}.parquet"), os.path.join(root, f"{other}.parquet"))
    whole = pq.read_table(os.path.join(tables_dir, f"{name}.parquet"))
    step = -(-whole.num_rows // pieces)
    chunks = [whole.slice(i * step, step) for i in range(pieces)]
    os.makedirs(os.path.join(root, name))
    return root, chunks


def _add(root: str, name: str, chunks, start: int, stop: int):
    for i in range(start, stop):
        pq.write_table(chunks[i], os.path.join(root, name, f"part-{i:03d}.parquet"))
        time.sleep(0.01)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def source_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_clean_stream_resumes_without_loss_or_doubles(spark, source_dir):
    root, chunks = _staged(source_dir, "theses", 4)
    home = tempfile.mkdtemp(prefix="sylva-stream-home-")
    _add(root, "theses", chunks, 0, 2)
    harvest.incremental_clean(spark, root, home, max_files=1)
    _add(root, "theses", chunks, 2, 4)
    harvest.incremental_clean(spark, root, home, max_files=1)
    harvest.incremental_clean(spark, root, home, max_files=1)
    got = spark.read.parquet(f"{home}/table").select(*cleaning.CLEAN_COLUMNS)
    want = clean_plans.clean_theses(spark, source_dir)
    assert spark_rows(got, cleaning.CLEAN_COLUMNS) == spark_rows(want, cleaning.CLEAN_COLUMNS)


def test_latest_and_monthly_streams_match_batch(spark, source_dir):
    root, chunks = _staged(source_dir, "theses", 3)
    latest_home = tempfile.mkdtemp(prefix="sylva-stream-home-")
    monthly_home = tempfile.mkdtemp(prefix="sylva-stream-home-")
    for k in range(3):
        _add(root, "theses", chunks, k, k + 1)
        harvest.latest_versions_job(spark, root, latest_home, max_files=1)
        harvest.monthly_counts_job(spark, root, monthly_home, max_files=1)
    cols = harvest.LATEST_COLUMNS
    got = harvest.current_from_changes(spark, f"{latest_home}/changes", ["identity"], cols)
    assert spark_rows(got, cols) == spark_rows(clean_plans.latest_records(spark, source_dir), cols)
    monthly = harvest.current_from_changes(spark, f"{monthly_home}/changes", ["institution", "month"], ["institution", "month", "n"])
    raw = tables.theses(spark, source_dir).toPandas()
    raw["institution"] = raw.file_name.str.extract(r"^([^-_]*)")[0]
    raw["month"] = raw.harvested_at.dt.to_period("M").dt.to_timestamp().dt.date
    expect = raw.groupby(["institution", "month"]).rec_id.nunique()
    assert {(r.institution, r.month): r.n for r in monthly.collect()} == expect.to_dict()


def test_weak_label_and_verdict_streams_match_batch(spark, source_dir):
    root, chunks = _staged(source_dir, "theses", 2)
    home = tempfile.mkdtemp(prefix="sylva-stream-home-")
    _add(root, "theses", chunks, 0, 1)
    harvest.weak_label_job(spark, root, home, max_files=1)
    _add(root, "theses", chunks, 1, 2)
    harvest.weak_label_job(spark, root, home, max_files=1)
    cols = labels.WEAK_LABEL_COLUMNS
    got = spark.read.parquet(f"{home}/table")
    assert spark_rows(got, cols) == spark_rows(labelling.weak_label_corpus(spark, source_dir), cols)

    root, chunks = _staged(source_dir, "reviews", 3)
    home = tempfile.mkdtemp(prefix="sylva-stream-home-")
    # reviews arrive newest piece first: late reviews must not override newer ones
    for k in (2, 0, 1):
        _add(root, "reviews", chunks, k, k + 1)
        harvest.review_verdicts_job(spark, root, home, max_files=1)
    vcols = harvest.VERDICT_COLUMNS
    got = harvest.current_from_changes(spark, f"{home}/changes", ["rec_id"], vcols)
    want = reviews.current_verdicts(
        reviews.named_reviews(tables.reviews(spark, source_dir), tables.theses(spark, source_dir))
    )
    assert spark_rows(got, vcols) == spark_rows(want, vcols)


def test_stream_follows_a_replaced_table(spark, data_root, tmp_path):
    for name in ["theses", "institutions"]:
        shutil.copyfile(f"{data_root}/sf0.001/{name}.parquet", tmp_path / f"{name}.parquet")
    first = harvest.incremental_clean_stream(spark, str(tmp_path)).count()
    home = harvest.stream_home(spark, "score", str(tmp_path), "theses", "one model")
    assert first == clean_plans.clean_theses(spark, str(tmp_path)).count()
    assert home == harvest.stream_home(spark, "score", str(tmp_path), "theses", "one model")
    assert home != harvest.stream_home(spark, "score", str(tmp_path), "theses", "another model")
    shutil.copyfile(f"{data_root}/sf0.01/theses.parquet", tmp_path / "theses.parquet")
    second = harvest.incremental_clean_stream(spark, str(tmp_path)).count()
    assert second == clean_plans.clean_theses(spark, str(tmp_path)).count() > first


def test_repeated_batches_leave_the_change_log_as_it_was(spark, tmp_path):
    log = str(tmp_path / "changes")
    for batch_id, rows in [(0, [(1, "a"), (2, "b")]), (1, [(2, "c")]), (1, [(2, "c")])]:
        harvest.write_changes(spark.createDataFrame(rows, "k long, v string"), batch_id, log)
    assert {tuple(r) for r in harvest.current_from_changes(spark, log, ["k"], ["k", "v"]).collect()} == {(1, "a"), (2, "c")}
