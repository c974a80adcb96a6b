"""Crawl planning and merging over small tables of made-up stored pages; title and uncertainty reports."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from sylva.operators import reports
from sylva.sources.tables import LISTING_PAGES, RECORD_PAGES

T0 = dt.datetime(2024, 1, 1)
T1 = dt.datetime(2024, 2, 1)
SITE = "https://a.example"
OVERLOAD = "<h2>This website is under heavy load (queue full)</h2>"


def item(author, *more):
    return "<dl>" + "".join(f"<dd>{v}</dd>" for v in (author, "2020", "English\nPeat.\nRead More", *more)) + "</dl>"


@pytest.fixture(scope="module")
def stored(spark, scratch):
    folder = tempfile.mkdtemp(dir=scratch)

    def listing(*items):
        return "".join(
            f'<a class="lead" href="/items/{n}?locale=en">{title}</a><div class="content">A</div><div class="content">B</div>'
            for n, title in items
        )

    searches = [
        (1, f"{SITE}/s?page=1", T0, listing((1, "Old title"), (2, "Two"), (3, "Three"), (4, "Four"), (5, "Five"))),
        (2, f"{SITE}/s?page=2", T1, listing((1, "New title"))),
    ]
    items = [
        (1, f"{SITE}/items/1?locale=en", 503, T0, "error"),
        (2, f"{SITE}/items/1", 200, T1, item("Roe, Ann", "Master of Science")),
        (3, f"{SITE}/items/2", 404, T0, "error"),
        (4, f"{SITE}/items/3", 200, T0, OVERLOAD),
        (5, f"{SITE}/items/4", 200, T0, item("Hill, Bo")),
        (6, f"{SITE}/items/9", 200, T0, item("Day, Cy", "Doctor of Philosophy")),
    ]
    spark.createDataFrame(searches, LISTING_PAGES).write.parquet(f"{folder}/listing_pages.parquet")
    spark.createDataFrame(items, RECORD_PAGES).write.parquet(f"{folder}/record_pages.parquet")
    return folder


def test_uncertainty_batch_breaks_ties_by_id(spark):
    rows = [(3, 0.5, "c"), (2, 0.75, "b"), (1, 0.25, "a"), (4, 0.99, "d")]
    found = reports.uncertainty_batch(spark.createDataFrame(rows, "rec_id long, prob_eee double, title string"), size=3)
    assert [(r.rank, r.rec_id) for r in found.orderBy("rank").collect()] == [(1, 3), (2, 1), (3, 2)]
