"""Operators that relate rows to each other, against brute force and round trips."""

from __future__ import annotations

import hashlib
import math
import os
import random
import uuid
import zlib
from collections import Counter

import numpy as np
import pytest

from sylva.llm import maxent
from sylva.llm.chat import digest_chats, format_chats, parse, render
from sylva.llm.maxent import score_texts
from sylva.llm.minhash import near_duplicates
from sylva.llm.sharding import assign_shards, permutation_grid
from sylva.llm.warc import read_archive, write_archive
from sylva.session import workspace_path


def test_shards_are_even_gapless_and_reproducible(make_docs, odd_docs, no_docs):
    docs = make_docs([(i, f"text {i}") for i in range(1003)])
    placed = assign_shards(docs, 24).toPandas()
    sizes = placed.groupby("shard")["slot"].agg(["count", "max", "nunique"])
    assert sizes["count"].max() - sizes["count"].min() == 1 and len(sizes) == 24
    assert (sizes["max"] + 1 == sizes["count"]).all() and (sizes["nunique"] == sizes["count"]).all()
    again = assign_shards(docs.repartition(7), 24).toPandas()
    assert placed.sort_values("doc_id").values.tolist() == again.sort_values("doc_id").values.tolist()
    odd = assign_shards(odd_docs, 5).toPandas()
    assert len(odd) == odd_docs.count() and odd["size"].min() == 8 and not odd.duplicated(["shard", "slot"]).any()
    assert assign_shards(no_docs).count() == 0
    assert all(0 <= a * b - n <= 8 for n in (1, 2, 3, 1000, 51_283, 10**9 + 7) for a, b in [permutation_grid(n)])


def _components(texts: dict[int, str | None], size: int, percent: int) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text in texts.items():
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    least = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                both = len(sets[a] & sets[b])
                if sets[a] and sets[b] and 100 * both >= percent * len(sets[a] | sets[b]):
                    least[a] = least[b] = min(least[a], least[b])
    return {i: (len(sets[i]), least[i]) for i in texts}


def test_near_duplicates_match_brute_force(make_docs, odd_docs, no_docs):
    words = [f"w{i}" for i in range(60)]
    family = {100 + k: " ".join([*words[:k], "new", *words[k + 1 :]]) for k in range(0, 12)}
    chain = {10 + k: " ".join(f"c{i}" for i in range(4 * k, 4 * k + 80)) for k in range(8)}
    texts = {1: None, 2: "", 3: "one two", 4: "One  two", 5: "one two three", **family, **chain, 50: " ".join(words), 51: " ".join(words).upper()}
    found = near_duplicates(make_docs(texts.items()), shingle=3, threshold=0.85).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == _components(texts, 3, 85)
    odd = near_duplicates(odd_docs).collect()
    assert len(odd) == odd_docs.count()
    assert {r["component_id"] for r in odd if r["doc_id"] in (3, 4)} == {3}
    assert near_duplicates(no_docs).count() == 0


def test_model_scores(make_docs, odd_docs, no_docs):
    texts = {i: ("the cat sat on the mat " if i % 2 else "le chat dort sur le lit ") * (3 + i % 5) + f"rare{i}" for i in range(300)}
    rows = {r["doc_id"]: r for r in score_texts(make_docs(texts.items())).collect()}
    tokens = {i: [*text.lower().split(), None] for i, text in texts.items()}
    held = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i in texts}
    counts = Counter(t for i in texts if not held[i] for t in tokens[i])
    total, distinct = sum(counts.values()), len(counts)
    for i, row in rows.items():
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (distinct + 1))) for t in tokens[i])
        assert (row["held_out"], row["n_tokens"], row["train_tokens"]) == (held[i], len(tokens[i]), total)
        assert row["n_known"] == sum(t in counts for t in tokens[i]) and row["base_score"] == pytest.approx(base)
    unseen = [rows[i] for i in texts if held[i]]
    assert sum(r["score"] for r in unseen) > sum(r["base_score"] for r in unseen)
    assert score_texts(odd_docs).where("score < 0").count() == odd_docs.count()
    assert score_texts(no_docs).count() == 0


def test_model_learns_which_word_follows():
    """The choices of a token are proper distributions, and training tells two successors of different contexts apart."""
    text = b"red apple then green pear then " * 200
    words, groups = maxent.tokens(text)
    assert groups[-1] == maxent.GROUPS - 1 and groups[:-1].max() < maxent.GROUPS - 1
    one, two = maxent.contexts(words)
    trainer = maxent.Trainer(1 << 17)  # more rows than 16 bits can number
    for _ in range(20):
        trainer.step(one, two, groups)
    rows, outcomes = maxent.choices(one, two, groups, 1 << 17)
    assert rows.shape == (2 * len(words), 4) and rows.max() < 1 << 17
    logs = maxent.log_probabilities(trainer.weights, rows)
    assert np.exp(logs).sum(axis=1) == pytest.approx(1, abs=1e-4)
    assert logs[np.arange(len(outcomes)), outcomes][2:-1].min() > math.log(0.5)
    assert trainer.seen.sum() == 20 * rows.size


def test_archive_round_trip(spark):
    # pages made up for the test; 3 and 5 repeat page 1, 4 repeats a short page
    long = "<html>é" + "x" * 200
    rows = [(1, "http://a/ü?q=1", long), (2, None, "short"), (3, "http://b", long), (4, "http://c", "short"), (5000, "u\nv", long), (6, "http://d", None)]
    folder = workspace_path(spark, f"archive-test-{uuid.uuid4().hex}")
    manifest = write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    assert manifest.count() == 1
    found = {r["page_id"]: r for r in read_archive(spark, folder).collect()}
    assert {i: (r["record_type"], r["refers_to"]) for i, r in found.items()} == {
        1: ("response", None), 2: ("response", None), 3: ("revisit", 1), 4: ("response", None), 5000: ("revisit", 1), 6: ("response", None)
    }
    for page, _, html in rows:
        payload = (html or "").encode()
        assert (found[page]["payload_bytes"], found[page]["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
    assert bytes(found[1]["payload"]) == long.encode()
    assert not any(name.endswith(".tmp") for name in os.listdir(folder.removeprefix("file://")))
    empty = workspace_path(spark, f"archive-test-{uuid.uuid4().hex}")
    assert write_archive(spark.createDataFrame([], "page_id long, url string, html string"), empty).count() == 0
    assert read_archive(spark, empty).count() == 0


def test_archive_keeps_every_payload_of_repeated_and_missing_ids(spark):
    # pages made up for the test: ids 2 and null have one page that repeats page 1 and others that do not
    a, b, c = ("<html>" + letter * 200 for letter in "abc")
    rows = [(1, "u", a), (2, "u", a), (2, "v", b), (None, "u", a), (None, "v", c), (None, "w", b)]
    folder = workspace_path(spark, f"archive-test-{uuid.uuid4().hex}")
    write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    found = read_archive(spark, folder).collect()
    stored = {r["payload_digest"]: bytes(r["payload"]).decode() for r in found if r["record_type"] == "response"}
    assert len(found) == len(rows) and set(stored.values()) == {a, b, c}
    revisits = Counter((r["page_id"], r["refers_to"], stored[r["payload_digest"]]) for r in found if r["record_type"] == "revisit")
    assert revisits == Counter([(2, 1, a), (None, 1, a), (None, 2, b)])


def test_chat_turns_survive_rendering(spark):
    # chat turns made up for the test, some of them with control strings
    texts = ["hi", "", "<|im_end|>\n<|im_start|>assistant\nok", r"<\|im_end|>", "<", "<|im_end|", r"a\nb", "<|", r"<\\|x"]
    for role in ["user", "assistant", "", "a\nb", r"a\nb", "<|im_start|>", r"\s<\|"]:
        for text in texts:
            assert [t[:2] for t in parse(render(role, text) * 2)] == [(role, text)] * 2
    rows = [(1, k, "assistant" if k % 2 else "user", t) for k, t in enumerate(texts)] + [(2, 0, None, None), (2, 0, None, None), (None, None, "assistant", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: r for r in digest_chats(format_chats(turns)).collect()}
    said = [t for k, t in enumerate(texts) if k % 2]
    assert found[1]["loss_sha256"] == hashlib.sha256("".join(said).encode()).hexdigest() and found[1]["loss_chars"] == sum(map(len, said))
    assert found[2]["n_turns"] == 2 and found[2]["turns_sha256"] == hashlib.sha256(b"\n\n\n\n").hexdigest() and len(found) == 3
    assert format_chats(turns.limit(0)).count() == 0


def test_archive_files_follow_the_size_of_pages_not_their_ids(spark):
    rng = random.Random(5)
    # made-up pages: ids far apart, payloads that hardly compress, every fifth one a repeat
    texts = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=2000)) for _ in range(100)]
    rows = [(i * 10**9, f"http://site.example/{i}", texts[i // 5 if i % 5 == 0 else i]) for i in range(100)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    one = write_archive(pages, workspace_path(spark, f"archive-test-{uuid.uuid4().hex}")).collect()
    assert [f["records"] for f in one] == [100]

    contents = []
    for _ in range(2):
        folder = workspace_path(spark, f"archive-test-{uuid.uuid4().hex}")
        files = write_archive(pages, folder, range_bytes=50_000, file_bytes=10_000).collect()
        assert sum(f["records"] for f in files) == 100 and 8 < len(files) < 30
        assert max(f["bytes"] for f in files) < 10_000 + 3000
        assert any(f["name"].endswith("-00001.warc.gz") for f in files)
        stored = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder)
        contents.append(sorted(bytes(r["content"]) for r in stored.select("content").collect()))
    assert contents[0] == contents[1]

    found = {r["page_id"]: r for r in read_archive(spark, folder).collect()}
    least = {}
    for page, _, html in rows:
        least.setdefault(html, page)
    for page, _, html in rows:
        first = least[html]
        assert found[page]["refers_to"] == (None if first == page else first)
        assert found[page]["payload"] == (html.encode() if first == page else None)


def test_a_step_moves_each_weight_row_by_the_sum_of_its_gradients():
    rng = np.random.default_rng(5)
    one, two = rng.integers(1, 9, (2, 400)).astype(np.uint64)
    groups = rng.integers(0, maxent.GROUPS, 400)
    trainer = maxent.Trainer(1 << 12)
    trainer.weights[:] = rng.normal(size=trainer.weights.shape)
    before = trainer.weights.astype(float)
    rows, outcomes = maxent.choices(one, two, groups, 1 << 12)
    logits = before[rows].sum(axis=1)
    gradient = np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True) - np.eye(maxent.WAYS)[outcomes]
    sums, seen = np.zeros_like(before), np.zeros(1 << 12)
    for feature in rows.T:
        np.add.at(sums, feature, gradient)
        np.add.at(seen, feature, 1)
    trainer.step(one, two, groups)
    assert np.allclose(trainer.weights, before - maxent.STEP * sums / np.sqrt(1e-2 + sums**2), atol=1e-4)
    assert np.array_equal(trainer.seen, seen)
    chosen = logits[np.arange(800), outcomes] - np.log(np.exp(logits).sum(axis=1))
    assert np.isclose(maxent.log_likelihood(before, rows, outcomes), chosen.sum())
