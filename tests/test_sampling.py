from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from sylva.operators import sampling
from sylva.plans import labelling
from sylva.plans import sampling as plans


def _strata(spark, n_hot=3000):
    # one hot stratum holding most rows, two small ones and one empty quota
    rows = [(i, "hot") for i in range(n_hot)] + [(n_hot + i, "mid") for i in range(40)] + [(9000, "tiny")]
    return spark.createDataFrame(rows, "rec_id long, s string")


def test_quota_sample_equals_smallest_keys(spark):
    df = _strata(spark)
    quotas = {"hot": 25, "mid": 40, "tiny": 5, "none": 3}
    got = sampling.quota_sample(df, "s", quotas, seed=11).select("rec_id", "s").collect()
    counts = Counter(r.s for r in got)
    assert counts == {"hot": 25, "mid": 40, "tiny": 1}
    assert len({r.rec_id for r in got}) == len(got)
    keyed = df.withColumn("k", sampling.uniform_key(F.col("rec_id"), 11)).toPandas()
    brute = set()
    for s, q in quotas.items():
        part = keyed[keyed.s == s].sort_values(["k", "rec_id"]).head(q)
        brute |= set(part.rec_id)
    assert {r.rec_id for r in got} == brute


def test_balance_takes_the_smallest_keys_of_each_class(spark):
    rows = [(i, "EEE" if i % 3 else "other") for i in range(6000)] + [(9000, None)]
    df = spark.createDataFrame(rows, "rec_id long, s string")
    got = sampling.balance(df, "s", ["EEE", "other"], seed=4).toPandas()
    keyed = df.withColumn("k", sampling.uniform_key(F.col("rec_id"), 4)).toPandas().sort_values(["k", "rec_id"])
    assert set(got.rec_id) == {i for s in ("EEE", "other") for i in keyed[keyed.s == s].head(2000).rec_id}
    assert list(got.columns) == df.columns and len(got) == 4000
    assert sampling.balance(df.where("s = 'EEE'"), "s", ["EEE", "other"], seed=4).count() == 0


def test_quota_sample_is_deterministic_and_seeded(spark):
    df = _strata(spark)
    a = {r.rec_id for r in sampling.quota_sample(df, "s", {"hot": 30}, seed=1).collect()}
    b = {r.rec_id for r in sampling.quota_sample(df, "s", {"hot": 30}, seed=1).collect()}
    c = {r.rec_id for r in sampling.quota_sample(df, "s", {"hot": 30}, seed=2).collect()}
    assert a == b and a != c


def test_split_and_folds_laws(spark):
    df = _strata(spark, n_hot=1003)
    split = sampling.stratified_split(df, "s", 0.8, seed=5, id_col="rec_id").toPandas()
    for s, g in split.groupby("s"):
        n_train = (g.split == "train").sum()
        assert abs(n_train - 0.8 * len(g)) < 1
    folds = sampling.stratified_folds(df, "s", 5, seed=5).toPandas()
    assert len(folds) == df.count()
    for s, g in folds.groupby("s"):
        sizes = g.fold.value_counts()
        assert sizes.max() - sizes.min() <= 1
        assert set(g.fold) <= {1, 2, 3, 4, 5}


def test_stratified_rank_is_exact(spark):
    df = _strata(spark, n_hot=500)
    ranked = sampling.stratified_rank(df, ["s"], seed=3, buckets=16).toPandas()
    for s, g in ranked.groupby("s"):
        expect = g.sort_values(["draw_key", "rec_id"]).rec_id.tolist()
        got = g.sort_values("stratum_rank").rec_id.tolist()
        assert expect == got
        assert sorted(g.stratum_rank) == list(range(1, len(g) + 1))


def test_seed_training_set_quotas(spark, tables_dir):
    seed_set = plans.seed_training_set(spark, tables_dir).toPandas()
    weak = labelling.weak_label_corpus(spark, tables_dir).toPandas()
    available = weak.label_status.value_counts()
    got = seed_set.label_status.value_counts()
    for status, q in plans.SEED_QUOTAS.items():
        assert got.get(status, 0) == min(q, available.get(status, 0))
    assert "ambiguous" not in got
    assert seed_set.rec_id.is_unique


def test_review_sample_and_balance(spark, tables_dir):
    rs = plans.review_sample(spark, tables_dir).toPandas()
    weak = labelling.weak_label_corpus(spark, tables_dir).toPandas()
    n_pos = (weak.label_status == "positive_eee").sum()
    n_near = (weak.is_geo & (weak.n_eee == 0)).sum()
    assert (rs.pool == "positive").sum() == min(100, n_pos)
    assert (rs.pool == "near").sum() == min(20, n_near)
    bal = plans.balanced_program_set(spark, tables_dir).toPandas()
    counts = bal.category.value_counts()
    assert counts.get("EEE", 0) == counts.get("other", 0)
