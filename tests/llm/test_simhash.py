"""SimHash fingerprints and their groups against plain versions."""

from __future__ import annotations

import random

import pytest
import xxhash

from sylva.llm import simhash
from sylva.operators.components import connected_components


def _fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _groups(prints: set[int]) -> dict[int, int]:
    """The least fingerprint reachable over at most two differing bits, by looking at all of them."""
    least: dict[int, int] = {}
    for start in sorted(prints):
        waiting = [] if start in least else [start]
        while waiting:
            here = waiting.pop()
            if here not in least:
                least[here] = start
                waiting += [other for other in prints if other not in least and (other ^ here).bit_count() <= 2]
    return least


def test_documents_match_brute_force(spark, make_docs, odd_docs, no_docs):
    words = [f"w{i}" for i in range(80)]
    family = [(100 + k, " ".join([*words[:k], "new", *words[k + 1 :]])) for k in range(30)]
    docs = make_docs([*family, (7, " ".join(words).upper()), (8, "w0  w1"), (9, "W0 w1")]).unionByName(odd_docs)
    texts = [(r["doc_id"], _fingerprint(r["text"])) for r in docs.collect()]
    group = _groups({found for _, found in texts})
    named: dict[int, int] = {}
    for doc_id, found in texts:
        if doc_id is not None:
            named[group[found]] = min(doc_id, named.get(group[found], doc_id))
    expected = [(doc_id, f"{found:016x}", named[group[found]]) for doc_id, found in texts]
    rows = [tuple(r) for r in simhash.similar_fingerprints(docs).collect()]
    assert sorted(rows, key=repr) == sorted(expected, key=repr)
    assert simhash.similar_fingerprints(no_docs).count() == 0


@pytest.mark.parametrize("crowd", [0, 20, 10**6])
def test_links_join_the_right_fingerprints(spark, monkeypatch, crowd):
    """Pairs, neighbouring values and a mix of both give the same groups."""
    monkeypatch.setattr(simhash, "CROWD", crowd)
    rng = random.Random(4)
    centre, unsteady = rng.getrandbits(64), rng.sample(range(64), 9)
    prints = {centre ^ sum(1 << bit for bit in unsteady if rng.random() < 0.5) for _ in range(200)}
    for _ in range(30):  # chains of small steps, some of them one bit too far
        at = rng.getrandbits(64)
        for _ in range(8):
            at ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 3)))
            prints.add(at)
    signed = {found - (1 << 64) if found >> 63 else found: found for found in prints}
    links = simhash._links(spark.createDataFrame([(s,) for s in signed], "print long"), 2)
    joined = {signed[s]: s for s in signed} | {signed[r["node"]]: r["component"] for r in connected_components(links, "u", "v").collect()}
    group = _groups(prints)
    assert len({(group[p], joined[p]) for p in prints}) == len(set(group.values())) == len(set(joined.values()))


def test_chains_never_lose_a_near_pair():
    rng = random.Random(5)
    chains = [simhash.chain_masks(start, 2) for start in range(simhash.SEGMENTS)]
    for _ in range(2000):
        differing = sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 2)))
        assert any(all((differing & mask).bit_count() <= allowed for mask, allowed in chain) for chain in chains)
