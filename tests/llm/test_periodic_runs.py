"""Periodic runs against a search that tries every period."""

from __future__ import annotations

import random

import pytest

from sylva.llm.periodic_runs import describe_runs, periodic_runs, search_texts


def _all_runs(words: list[bytes], least_words: int, least_repeats: int) -> list[tuple[int, int, int]]:
    shortest: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // least_repeats + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > at and end - at + period >= max(least_words, least_repeats * period):
                shortest.setdefault((at, end - at + period), period)
            at = end + 1
    return sorted((start, length, period) for (start, length), period in shortest.items())


def _texts(seed: int) -> list[bytes]:
    """Random words, with up to three stretches that repeat."""
    rng, texts = random.Random(seed), []
    for _ in range(400):
        words = [f"w{rng.randint(0, rng.choice([1, 2, 40]))}" for _ in range(rng.randint(0, 120))]
        for _ in range(rng.randint(0, 3)):
            start, period = rng.randint(0, len(words)), rng.randint(1, 20)
            for i in range(start, min(len(words), start + rng.randint(0, 80))):
                words[i] = words[start + (i - start) % period]
        texts.append("\n ".join(words).encode())
    return texts


@pytest.mark.parametrize("least_words, least_repeats", [(24, 3), (1, 3), (10, 5)])
def test_runs_match_brute_force(least_words, least_repeats):
    texts = _texts(least_words)
    for text, (runs, collapsed) in zip(texts, search_texts(texts, least_words, least_repeats), strict=True):
        words = text.split()
        expected = _all_runs(words, least_words, least_repeats)
        assert [tuple(run) for run in runs.tolist()] == expected
        repeated = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert collapsed == b" ".join(word for i, word in enumerate(words) if i not in repeated)


def test_documents_with_odd_texts(make_docs, odd_docs, no_docs):
    rows = [(r["doc_id"], r["text"], r["repetition"]) for r in periodic_runs(odd_docs).collect()]
    assert len(rows) == odd_docs.count()
    for doc_id, text, found in rows:
        if doc_id == 5:  # four words, 20,000 times
            assert [tuple(run) for run in found["runs"]] == [(0, 80_000, 4)] and found["collapsed"] == "ein Übermaß an Wörtern"
        else:
            assert found["runs"] == [] and found["collapsed"].encode() == b" ".join((text or "").encode().split())
    assert periodic_runs(no_docs).count() == 0
    with pytest.raises(ValueError):
        periodic_runs(no_docs, least_repeats=2)


def test_strongest_run_is_chosen_by_exact_share(make_docs):
    two = " ".join(["a b c"] * 9 + ["x"] + ["d e f"] * 9 + ["y"] + ["g"] * 25)
    tie = " ".join(["a b c"] * 9 + ["x"] + ["d e f"] * 9)
    found = {r["doc_id"]: r for r in describe_runs(periodic_runs(make_docs([(1, two), (2, tie), (3, None)]))).collect()}
    pick = {i: (r["n_runs"], r["start"], r["length"], r["period"], r["exponent_milli"]) for i, r in found.items()}
    assert pick == {1: (3, 56, 25, 1, 25_000), 2: (2, 0, 27, 3, 9_000), 3: (0, None, None, None, None)}
