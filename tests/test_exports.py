from __future__ import annotations

import datetime as dt

import pytest

from sylva.plans.exports import clean_export_records
from sylva.sources import exports
from sylva.sources.tables import EXPORT_FILES, INSTITUTIONS

# Made-up export bodies in both layouts, with quoting edge cases.
PREAMBLE = (
    "Total number of results: 2\r\nSearch: degree theses\r\n"
    '"#Title","#Abstract","#Author(s)","#Publication date","#Degree"\r\n'
    'A, title,"Line one\r\nline two",(Fall 2023) Hill, Sara,2023,PhD\r\n'
)
PLAIN = 'titles,authors,abstracts,redirects,degree\nT1,"Roe, Ann","He said ""hi""",/items/1,MSc\nT2,,,,\n'


def test_parse_layouts():
    assert exports.layout_of("x.CSV", PREAMBLE) == "preamble"
    assert exports.layout_of("x.csv", PLAIN) == "plain"
    assert exports.layout_of("x.html", PLAIN) == "not_csv"
    with pytest.raises(exports.BadFile):
        exports.parse_body(PREAMBLE, "preamble")  # six fields against five headers
    rows = exports.parse_body(PLAIN, "plain")
    assert rows[0] == {
        "title": "T1",
        "abstract": 'He said "hi"',
        "authors": "Roe, Ann",
        "pub_date": None,
        "degree": "MSc",
        "link": "/items/1",
    }
    assert rows[1] == {k: None for k in rows[0]} | {"title": "T2"}


def test_multiline_and_bad_files():
    good = PREAMBLE.replace("A, title,", '"A, title",').replace("(Fall 2023) Hill, Sara", '"(Fall 2023) Hill, Sara"')
    rows = exports.parse_body(good, "preamble")
    assert rows == [
        {
            "title": "A, title",
            "abstract": "Line one\r\nline two",
            "authors": "(Fall 2023) Hill, Sara",
            "pub_date": "2023",
            "degree": "PhD",
            "link": None,
        }
    ]
    with pytest.raises(exports.BadFile):
        exports.parse_body('titles,authors\n"unterminated,x\n', "plain")
    assert exports.parse_body("titles,authors\n", "plain") == []


def test_parse_exports_job(spark):
    files = [
        (1, "Harrowgate_Results_1.csv", PLAIN, dt.datetime(2024, 1, 1)),
        (2, "Northvale-abstracts.csv", 'titles,authors\n"open,x\n', dt.datetime(2024, 1, 1)),
        (3, "Corrin_Results_2.html", "<html></html>", dt.datetime(2024, 1, 1)),
        (4, "Pinecrest_empty.csv", "titles,authors\n", dt.datetime(2024, 1, 1)),
    ]
    parsed = exports.parse_exports(spark.createDataFrame(files, EXPORT_FILES))
    report = {r.file_id: (r.institution, r.layout, r.status, r.n_records) for r in exports.export_file_report(parsed).collect()}
    assert report == {
        1: ("Harrowgate", "plain", "ok", 2),
        2: ("Northvale", "plain", "bad", 0),
        3: ("Corrin", "not_csv", "skipped", 0),
        4: ("Pinecrest", "plain", "ok", 0),
    }
    records = exports.export_records(parsed)
    assert records.count() == sum(v[3] for v in report.values())
    inst = spark.createDataFrame([("Harrowgate", "University of Harrowgate", "ON")], INSTITUTIONS)
    clean = clean_export_records(records, inst).collect()
    assert len(clean) == 1 and clean[0].firstname_lastname == "Ann Roe" and clean[0].degree == "MSc"


def test_read_pooled_and_harmonise(spark, scratch):
    import os
    import tempfile

    from sylva.sources import csv_files

    folder = tempfile.mkdtemp(dir=scratch)
    with open(os.path.join(folder, "A-one.csv"), "w") as f:
        f.write('Title,Category\n"Multi\nline",EEE\n')
    with open(os.path.join(folder, "B-two.CSV"), "w") as f:
        f.write("title,prob_EEE,category\nSecond,0.25,other\n")
    pooled = csv_files.read_pooled(spark, folder)
    tidy = csv_files.harmonise(pooled, {"title": ["Title", "title"], "category": ["category"], "doi": ["DOI"]})
    got = sorted((r.title, r.category, r.doi) for r in tidy.collect())
    assert got == [("Multi\nline", "EEE", None), ("Second", "other", None)]


def test_records_come_in_bounded_batches(monkeypatch):
    # export bodies made up for the test; the third breaks off in its last line
    body = "titles,authors,abstracts,redirects,degree\n" + "".join(f"t{i},a,{'x' * 100},r,d\n" for i in range(200))
    names, bodies = ["A-1.csv", "B.html", "C.csv", "D.csv"], [body, "<html>", body + 't,"a', ""]
    files = exports.pa.RecordBatch.from_pydict({"file_id": [1, 2, 3, 4], "file_name": names, "body": bodies})
    whole = [row for batch in exports._parse_batches(iter([files])) for row in batch.to_pylist()]
    monkeypatch.setattr(exports, "BATCH_CHARS", 5_000)
    batches = list(exports._parse_batches(iter([files, files])))
    assert max(batch.num_rows for batch in batches) <= 11
    assert [row for batch in batches for row in batch.to_pylist()] == whole * 2
    assert [(r["file_id"], r["status"], r["n_records"]) for r in whole if r["kind"] == "file"] == [(1, "ok", 200), (2, "skipped", 0), (3, "bad", 0), (4, "ok", 0)]
    assert [r["row_no"] for r in whole if r["kind"] == "record"] == list(range(1, 201))
