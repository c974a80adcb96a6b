"""Fill-in-the-middle texts against a plain version that joins strings."""

from __future__ import annotations

import hashlib
import re

from sylva.llm.fill_middle import ORDERS, fill_in_middle, invert, permute, rearrange, restore


def _plain(text: str, key: str) -> tuple:
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    seed = hashlib.sha256(key.encode()).hexdigest()
    first, second, use, side = (int(seed[k : k + 8], 16) for k in (0, 8, 16, 24))
    if not text or use % 100 >= 90 or re.search("<[PSM]>", text):
        return len(units), "plain", None, None, text
    low, high = sorted((first % (len(units) + 1), second % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
    if side % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_match_plain_version_and_restore(make_docs, odd_docs, no_docs):
    texts = ["a", "é", "two  words\r\n", "<P", "<P>", "x <M> y", "S><P<M", "𝒳yz 12½ ab_c", "code(x) { return <S; }"]
    docs = make_docs([(i, texts[i % len(texts)]) for i in range(300)]).unionByName(odd_docs)
    rows = fill_in_middle(docs).collect()
    assert len(rows) == docs.count()
    for row in rows:
        text, found = row["text"] or "", row["rearranged"]
        key = f"1:{'' if row['doc_id'] is None else row['doc_id']}"
        assert tuple(found)[:5] == _plain(text, key)
        assert found["output_sha256"] == hashlib.sha256(found["output"].encode()).hexdigest()
        assert found["restored_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert {row["rearranged"]["form"] for row in rows} == {"plain", "psm", "spm"}
    assert fill_in_middle(no_docs).count() == 0


def test_shares_of_forms_are_parameters():
    forms = [rearrange(b"some text", f"7:{i}", 100, 100)[1] for i in range(50)]
    assert set(forms) == {"spm"} and rearrange(b"some text", "7:1", 0, 100)[1] == "plain"


def test_orders_invert():
    for form, order in ORDERS.items():
        assert permute(permute(list("abcdef"), order), invert(order)) == list("abcdef")
        output = "".join(permute(["<P>", "<S>", "<M>", "a<", "", "c"], order)).encode()
        assert b"".join(piece.content for piece in restore(output, form)) == b"a<c"
