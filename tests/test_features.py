from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np

from sylva.operators import dedup, features, model, reports


def _docs(spark):
    rows = [
        (1, "Species habitat; species-richness of the forest's edge. Ünïcode wörds 2024!"),
        (2, "Habitat loss and species loss, and the forest."),
        (3, "   "),
        (4, None),
        (5, "species " * 6 + "forest"),
    ]
    return spark.createDataFrame(rows, "rec_id long, combined_text string")


def _brute_tokens(text, stops):
    toks = re.findall(r"[^\W_]+", (text or "").lower())
    return Counter(t for t in toks if t not in stops)


def test_tokens_match_brute_force(spark):
    stops = set(features.english_stop_words())
    docs = _docs(spark)
    got = {(r.rec_id, r.term): r.n for r in features.token_rows(docs, "combined_text", list(stops)).collect()}
    expect = {}
    for rid, text in docs.collect():
        for term, n in _brute_tokens(text, stops).items():
            expect[(rid, term)] = n
    assert got == expect


def test_tfidf_and_standardise_match_brute_force(spark):
    stops = features.english_stop_words()
    docs = _docs(spark)
    tokens = features.token_rows(docs, "combined_text", stops)
    vocab = features.vocabulary(tokens, min_times=2, max_tokens=3)
    v = [r.term for r in vocab.orderBy("rank").collect()]
    assert v == ["species", "forest", "habitat"]
    n_docs = docs.count()
    terms = features.document_terms(docs, "combined_text", stops)
    weighted = features.weighted_vocabulary(terms, n_docs, min_times=2, max_tokens=3)
    tfidf = features.tfidf_rows(terms, weighted)
    got = {(r.rec_id, r.term): r.tfidf for r in tfidf.collect()}
    assert "Exchange" not in tfidf._jdf.queryExecution().executedPlan().toString()
    assert not features.tfidf_rows(terms, weighted.limit(0)).collect()
    counts = {rid: _brute_tokens(t, set(stops)) for rid, t in docs.collect()}
    df = {t: sum(1 for c in counts.values() if c[t]) for t in v}
    assert len(got) == sum(1 for c in counts.values() for t in v if c[t])
    for rid, c in counts.items():
        total = sum(c[t] for t in v)
        for t in v:
            if c[t]:
                want = c[t] / total * math.log(1 + n_docs / df[t])
                assert abs(got[(rid, t)] - want) < 1e-12
    stats = {r.term: (r.mean, r.sd) for r in features.standardise_stats(tfidf, weighted, n_docs).collect()}
    for t in v:
        col = np.array([got.get((rid, t), 0.0) for rid in counts])
        assert abs(stats[t][0] - col.mean()) < 1e-12 and abs(stats[t][1] - col.std(ddof=1)) < 1e-12


def test_fitted_stages_match_relational_vocabulary(spark):
    from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct

    stops = features.english_stop_words()
    # the fitted stages read combined text, which is never null
    docs = _docs(spark).fillna({"combined_text": ""})
    stages, terms = features.fit_feature_stages(docs, min_times=2, max_tokens=3)
    assert terms == ["species", "forest", "habitat"]
    cv = next(s for s in stages if isinstance(s, CountVectorizerModel))
    assert cv.vocabulary == terms
    idf = next(s for s in stages if isinstance(s, ElementwiseProduct)).getScalingVec().toArray()
    counts = [_brute_tokens(t, set(stops)) for _, t in docs.collect()]
    n_docs = len(counts)
    for t, got in zip(terms, idf):
        df = sum(1 for c in counts if c[t])
        assert abs(got - math.log(1 + n_docs / df)) < 1e-12


def test_roc_auc_matches_rank_formula(spark):
    rng = np.random.default_rng(3)
    prob = np.round(rng.random(300), 2)
    y = (rng.random(300) < prob).astype(float)
    df = spark.createDataFrame([(float(p), float(t), int(i % 3)) for i, (p, t) in enumerate(zip(prob, y))], "p double, y double, g int")
    got = {r.g: r.roc_auc for r in model.roc_auc(df, "p", "y", ["g"], buckets=4).collect()}
    for g in range(3):
        m = np.arange(300) % 3 == g
        above = np.sign(prob[m & (y == 1)][:, None] - prob[m & (y == 0)][None, :])
        assert abs(got[g] - (above.mean() + 1) / 2) < 1e-12


def test_near_duplicates_match_brute_force(spark):
    base = [f"w{i}" for i in range(60)]
    near = list(base)
    near[30] = "changed"
    rows = [
        (1, " ".join(base)),
        (2, " ".join(near)),
        (3, " ".join(base)),
        (4, " ".join(reversed(base))),
        (5, "too short text"),
        (6, None),
        (7, " ".join(base[:40] + [f"x{i}" for i in range(20)])),
    ]
    docs = spark.createDataFrame(rows, "rec_id long, abstract string")
    got = {(r.rec_id_a, r.rec_id_b): r.jaccard for r in dedup.near_duplicate_pairs(docs).collect()}

    def sh(t):
        w = t.lower().split()
        return {" ".join(w[i : i + 5]) for i in range(len(w) - 4)}

    sets = {rid: sh(t) for rid, t in rows if t and len(t.split()) >= 5}
    ids = sorted(sets)
    exact = {(a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b]) for i, a in enumerate(ids) for b in ids[i + 1 :]}
    for pair, j in exact.items():
        if j >= 0.9:
            assert pair in got
        if j < 0.7:
            assert pair not in got
    for pair, j in got.items():
        assert abs(exact[pair] - j) < 1e-12
    assert (1, 3) in got and got[(1, 3)] == 1.0


def test_shingles_split_every_text_once(spark):
    docs = spark.createDataFrame([(1, " One two  three four five six "), (2, "too short"), (3, None)], "rec_id long, abstract string")
    hashed = dedup.with_shingle_hashes(docs, "abstract")
    grouped = hashed.where("sh is not null").selectExpr("rec_id", "sh", "xxhash64(sh) as gid")
    assert grouped._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
    expected = spark.sql("select sort_array(array(xxhash64('one two three four five'), xxhash64('two three four five six'))) as sh").first().sh
    assert [(row.rec_id, row.sh) for row in hashed.orderBy("rec_id").collect()] == [(1, expected), (2, None), (3, None)]


def test_near_duplicate_clusters_match_union_find(spark):
    base = [f"w{i}" for i in range(200)]
    step1 = list(base)
    step1[100] = "changed"
    step2 = list(step1)
    step2[50] = "again"
    other = [f"v{i}" for i in range(200)]
    rows = [
        (1, " ".join(base)),
        (2, " ".join(step1)),
        (3, " ".join(base).upper()),
        (4, " ".join(reversed(base))),
        (5, "too short text"),
        (6, None),
        (7, " ".join(step2)),
        (8, " ".join(other)),
        (9, "  ".join(other)),
        (10, " ".join(other[:100] + base[:100])),
    ]
    docs = spark.createDataFrame(rows, "rec_id long, abstract string")
    got = {r.rec_id: (r.cluster_id, r.cluster_size) for r in dedup.near_duplicate_clusters(docs).collect()}

    def sh(t):
        w = t.lower().split()
        return {" ".join(w[i : i + 5]) for i in range(len(w) - 4)}

    sets = {rid: sh(t) for rid, t in rows if t and len(t.split()) >= 5}
    parent = {r: r for r in sets}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
            # the test texts are either near copies or far apart
            assert j >= 0.9 or j < 0.5
            if j >= 0.9:
                parent[find(a)] = find(b)
    comps = {}
    for r in ids:
        comps.setdefault(find(r), []).append(r)
    expected = {r: (min(c), len(c)) for c in comps.values() if len(c) > 1 for r in c}
    assert got == expected
    assert got[7] == (1, 4) and got[9] == (8, 2)


def test_terms_are_counted_without_a_shuffle(spark):
    plan = features.token_rows(_docs(spark), "combined_text", ["the"])._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Aggregate" not in plan


def test_top_terms_of_records_that_name_their_institution(spark):
    rows = [(1, "a", "Soil, soil, soil"), (2, "a", "river soil"), (3, "a", "river bog"), (4, "b", None), (5, None, "bog")]
    docs = spark.createDataFrame(rows, "rec_id long, institution string, combined_text string")
    found = reports.top_terms_by_institution(features.token_rows(docs, "combined_text", [], keep=("institution",)), top=2)
    assert {tuple(r) for r in found.collect()} == {("a", 1, "river", 2), ("a", 2, "soil", 2), (None, 1, "bog", 1)}
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()


def test_a_vocabulary_reaches_the_jvm_in_a_few_calls(spark, monkeypatch):
    from pyspark.ml.feature import CountVectorizerModel

    terms = [f"térm{i}" for i in range(500)]
    client, calls = spark.sparkContext._gateway._gateway_client, []
    send = client.send_command
    monkeypatch.setattr(client, "send_command", lambda *a, **k: calls.append(1) or send(*a, **k))
    counter = features.vocabulary_counter(terms, "terms", "counts")
    assert len(calls) < 200 and counter.vocabulary == terms
    docs = spark.createDataFrame([(["térm3", "térm499", "térm3", "none"],), ([],)], "terms array<string>")
    usual = CountVectorizerModel.from_vocabulary(terms, inputCol="terms", outputCol="counts")
    assert counter.transform(docs).collect() == usual.transform(docs).collect()
