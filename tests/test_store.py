"""The model store, review rounds and inputs that once broke them."""

from __future__ import annotations

import shutil
from concurrent.futures import ThreadPoolExecutor

import duckdb

from sylva.plans import training
from sylva.sources.exports import parse_body
from sylva.sources.tables import REVIEWS
from sylva.streaming import harvest


def test_store_follows_nested_files(spark, data_root, tmp_path):
    for name in ["theses", "institutions"]:
        shutil.copyfile(f"{data_root}/sf0.001/{name}.parquet", tmp_path / f"{name}.parquet")
    rules = spark.read.parquet(f"{data_root}/sf0.001/lexicon.parquet")
    rules.write.partitionBy("list_name").parquet(f"{tmp_path}/lexicon.parquet")
    before = training.store_path(spark, str(tmp_path), 1)
    assert training.store_path(spark, str(tmp_path), 1) == before
    rules.limit(1).drop("list_name").write.mode("append").parquet(f"{tmp_path}/lexicon.parquet/list_name=eee")
    assert training.store_path(spark, str(tmp_path), 1) != before


def test_concurrent_jobs_may_fill_an_empty_store(spark, data_root):
    tables = f"{data_root}/sf0.001"
    with ThreadPoolExecutor(4) as pool:
        counts = list(pool.map(lambda _: training.stored_split(spark, tables, seed=901).count(), range(4)))
    assert len(set(counts)) == 1 and counts[0] > 0


def test_very_long_abstract_is_read():
    # an export body made up for the test
    body = 'titles,authors,abstracts,redirects,degree\nt,a,"' + "x" * 200_000 + '",r,d\n'
    assert len(parse_body(body, "plain")[0]["abstract"]) == 200_000


def test_months_are_utc_and_tables_may_be_folders(spark, data_root, tmp_path):
    theses = spark.read.parquet(f"{data_root}/sf0.001/theses.parquet")
    theses.repartition(3).write.parquet(str(tmp_path / "theses.parquet"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        found = {r["month"] for r in harvest.harvest_monthly_stream(spark, str(tmp_path)).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    source = f"{data_root}/sf0.001/theses.parquet"
    expected = duckdb.sql(f"select distinct date_trunc('month', harvested_at)::date from '{source}'").fetchall()
    assert found == {month for (month,) in expected}
