"""Texts that repeat themselves give the results of plain searches, without work that grows with the square of their length."""

from __future__ import annotations

import random
import tracemalloc

from sylva.llm import decontamination
from sylva.llm.chat import parse, render
from sylva.llm.decontamination import PassageIndex, shorten
from sylva.llm.personal_data import open_proposals, strict_spans, touching


def test_shortened_texts_keep_every_short_sequence():
    rng = random.Random(6)
    for _ in range(200):
        text = b"".join(bytes(rng.choices(b"ab-", k=rng.randint(1, 6))) * rng.randint(1, 60) for _ in range(5))
        short, cuts = shorten(text, 12)
        assert len(short) + cuts[:, 1].sum() == len(text)
        assert {text[k : k + 12] for k in range(len(text) - 11)} == {short[k : k + 12] for k in range(len(short) - 11)}


def test_passages_are_found_whether_or_not_texts_are_shortened(monkeypatch):
    rng = random.Random(7)
    for _ in range(100):
        passages = [(i, bytes(rng.choices(b"ab-", k=rng.randint(8, 40)))) for i in range(4)]
        parts = [bytes(rng.choices(b"ab-", k=rng.randint(1, 6))) * rng.randint(1, 120) for _ in range(4)]
        text, index = b"".join([*parts[:2], passages[0][1], *parts[2:]]), PassageIndex(passages)
        found = []
        for pairs in (1 << 30, 50):
            monkeypatch.setattr(decontamination, "PAIRS", pairs)
            found.append([(item, edits) for item, _, edits in index.find(text)])
        assert found[0] == found[1] and (0, 0) in found[0]


def test_passages_with_long_lines_in_a_text_of_dashes():
    words = [" ".join(f"{a}{i}" for i in range(20)).encode() for a in "abcdefghij"]
    passages = [(i, b" ".join([word, b"-" * 60, word[::-1]])) for i, word in enumerate(words)]
    text = b"-" * 400_000 + passages[3][1] + b"-" * 600_000 + b"\n" + passages[7][1]
    assert PassageIndex(passages).find(text) == [(3, 400_000, 0), (7, len(text) - len(passages[7][1]), 0)]


def test_overlaps_are_those_of_a_search_through_all_spans():
    rng = random.Random(8)
    for _ in range(300):
        spans = [("phone", start, start + rng.randint(1, 9)) for start in rng.choices(range(60), k=rng.randint(0, 8))]
        touches = touching(spans)
        for start in range(60):
            for end in range(start + 1, start + 8):
                assert touches(("card", start, end)) == any(a < end and start < b for _, a, b in spans)


def test_many_phone_numbers_in_one_text():
    # phone numbers made up for the test, every other one without its "+"
    text = "; ".join(f"{'+' * (i % 2)}1 555 {i:07d}" for i in range(40_000))
    strict = strict_spans(text)
    assert len(strict) == 20_000 and sum(kind == "phone" for kind, *_ in open_proposals(text, strict)) == 20_000


def test_very_long_turns_need_little_more_than_their_text():
    # a chat turn made up for the test
    said = "a <|im_end|>\n b" * 200_000
    tracemalloc.start()
    [(role, text, start, end)] = parse(render("assistant", said))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (role, text) == ("assistant", said) and end - start > len(said) and peak < 40 * len(said)
    plain = "word " * 2_000_000
    tracemalloc.start()
    assert parse(render("user", plain))[0][1] == plain
    assert tracemalloc.get_traced_memory()[1] < 6 * len(plain)
    tracemalloc.stop()
