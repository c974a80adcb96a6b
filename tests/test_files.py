"""CSV files written for people and read back, finished reviews, and catalogue search pages."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter
from pyspark.sql import functions as F

from sylva.operators import reviews
from sylva.sources import csv_files
from sylva.sources.tables import REVIEWS

T0 = dt.datetime(2024, 1, 1, 3, 4, 5, 678901)


def test_csv_round_trip(spark, scratch):
    folder = tempfile.mkdtemp(dir=scratch)
    texts = ['say "a, b"', " padded\t", "two\r\nlines\n", "", None, "back\\slash", '"', "été"]
    first = spark.createDataFrame([(i, t, T0) for i, t in enumerate(texts)], "id long, title string, at timestamp")
    csv_files.write_csv(first, f"{folder}/a")
    csv_files.write_csv(spark.createDataFrame([("only title", 100)], "title string, id long"), f"{folder}/b")
    found = csv_files.conform(csv_files.read_pooled(spark, folder), first.schema)
    assert sorted(map(tuple, found.collect())) == [*((i, t, T0) for i, t in enumerate(texts)), (100, "only title", None)]


def test_one_file_per_value(spark, scratch):
    folder = tempfile.mkdtemp(dir=scratch)
    # made up: "A b" is the common value, null and a value with a slash have one row each
    rows = [*((i, "A b") for i in range(50)), *((i, "C") for i in range(50, 55)), (55, None), (56, "x/y"), (56, "x/y")]
    table = spark.createDataFrame(rows, "rec_id long, institution string")
    csv_files.write_csv_per_value(table, "institution", f"{folder}/whole")
    csv_files.write_csv_per_value(table, "institution", f"{folder}/cut", rows_per_file=10)
    for name, common in (("whole", {1}), ("cut", range(5, 11))):
        files = csv_files.list_files(spark, f"{folder}/{name}")
        per_value = Counter(os.path.basename(os.path.dirname(f)) for f in files)
        assert len(per_value) == 4 and per_value.pop("by_institution=A b") in common and set(per_value.values()) == {1}
        found = csv_files.conform(csv_files.read_pooled(spark, f"{folder}/{name}"), table.schema)
        assert Counter(map(tuple, found.collect())) == Counter(rows)
    csv_files.write_csv_per_value(table.limit(0), "institution", f"{folder}/empty")
    assert csv_files.list_files(spark, f"{folder}/empty") == []


def test_sorted_files(spark, scratch):
    folder = tempfile.mkdtemp(dir=scratch)
    table = spark.range(100).repartition(7)
    for name, limit, n_files in (("one", 100, 1), ("three", 40, 3)):
        csv_files.write_sorted_csv(table, f"{folder}/{name}", [F.desc("id")], limit)
        files = csv_files.list_files(spark, f"{folder}/{name}")
        lines = [line.strip() for f in files for line in open(f.removeprefix("file:")) if line != "id\n"]
        assert len(files) == n_files and lines == [str(i) for i in reversed(range(100))]


def test_no_files(spark, scratch):
    folder = tempfile.mkdtemp(dir=scratch)
    open(os.path.join(folder, "empty.csv"), "w").close()
    assert csv_files.conform(csv_files.read_pooled(spark, folder), REVIEWS).collect() == []


def test_check_finished_reviews(spark):
    theses = spark.createDataFrame(
        [(1, "10.1/A", "Moss"), (1, "10.1/A", "Moss"), (2, None, "Thesis"), (3, None, "Thesis")],
        "rec_id long, doi string, title string",
    )
    rows = [  # made-up reviews
        (1, 1, None, None, " eee ", "ann", 1, T0),
        (2, 9, "Moss", None, "other", "ann", 1, T0),
        (3, None, "Thesis", " 10.1/a ", "OTHER", "bo", 1, T0),
        (4, None, "Thesis", "10.1/none", "EEE", "bo", 2, T0),
        (5, None, "Thesis", None, "maybe", "bo", 2, T0),
        (6, None, None, None, None, "bo", 2, T0),
    ]
    found = reviews.check_finished(spark.createDataFrame(rows, REVIEWS), theses)
    assert sorted(map(tuple, found.select("review_id", "verdict", "n_records", "status").collect())) == [
        (1, "EEE", 1, "accepted"),
        (2, "other", 0, "unmatched"),
        (3, "other", 1, "accepted"),
        (4, "EEE", 2, "accepted"),
        (5, None, 2, "no_verdict"),
        (6, None, 0, "no_verdict"),
    ]
