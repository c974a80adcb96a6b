"""Corpus reports against counts made in plain Python."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from sylva.operators import reports
from sylva.plans import cleaning
from sylva.plans import reports as jobs


def test_widespread_terms_rank_by_records_then_term(spark):
    clean = spark.createDataFrame([(1, "A"), (2, "A"), (3, "B"), (4, None)], "rec_id long, institution string")
    tokens = spark.createDataFrame(
        [(1, "soil", 9), (1, "air", 1), (2, "air", 1), (2, "water", 1), (3, "soil", 1), (4, "air", 2)], "rec_id long, term string, n int"
    )
    got = reports.top_terms_by_institution(tokens, clean, top=2).collect()
    assert {tuple(r) for r in got} == {("A", 1, "air", 2), ("A", 2, "soil", 1), ("B", 1, "soil", 1), (None, 1, "air", 1)}


def test_distinct_authors_are_within_five_percent(spark, tables_dir):
    clean = cleaning.clean_theses(spark, tables_dir)
    names, sizes = defaultdict(set), Counter()
    for r in clean.select("institution", "firstname_lastname").collect():
        sizes[r.institution] += 1
        names[r.institution] |= {r.firstname_lastname} - {None}
    got = jobs.distinct_authors_approx(spark, tables_dir).collect()
    assert {r.institution: r.n_records for r in got} == sizes
    assert all(abs(r.approx_authors - len(names[r.institution])) <= 0.05 * len(names[r.institution]) for r in got)


def test_abstract_lengths_have_the_stated_rank(spark, tables_dir):
    lengths = defaultdict(list)
    for r in cleaning.clean_theses(spark, tables_dir).where("abstract is not null").select("institution", "abstract").collect():
        lengths[r.institution].append(len(r.abstract.split()))
    got = {r.institution: r for r in jobs.abstract_length_quantiles(spark, tables_dir).collect()}
    assert got.keys() == lengths.keys()
    for institution, found in lengths.items():
        row, found = got[institution], sorted(found)
        assert (row.n, row.max_words) == (len(found), found[-1])
        for share, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            rank, slack = math.ceil(share * len(found)), 0.01 * len(found)
            assert found.index(value) + 1 - slack <= rank <= len(found) - found[::-1].index(value) + slack


def test_duplicate_titles_ignore_case_spacing_and_form(spark):
    rows = [(5, "A", "  The  Forest"), (2, "B", "the forest "), (3, "A", "The \ufb01eld"), (4, "A", "the field"), (6, "A", "alone"), (7, "A", " "), (8, "A", " "), (9, "A", None), (1, "A", None)]
    got = reports.duplicate_titles(spark.createDataFrame(rows, "rec_id long, institution string, title string")).collect()
    assert {(r.norm_title, r.n_records, r.n_institutions, *r.rec_ids) for r in got} == {("the forest", 2, 2, 2, 5), ("the field", 2, 1, 3, 4)}


def test_frequent_terms_lie_in_the_stated_band(spark, tables_dir):
    totals = Counter()
    for r in jobs.token_table(spark, tables_dir).collect():
        totals[r.term] += r.n
    everything = sum(totals.values())
    got = {r.term: r.est_count for r in jobs.frequent_terms_approx(spark, tables_dir).collect()}
    assert {t for t, n in totals.items() if n >= 0.001 * everything} <= got.keys()
    assert all(totals[t] >= 0.0005 * everything and abs(n - totals[t]) <= 0.0001 * everything for t, n in got.items())


def test_weak_labels_against_model_classes(spark):
    weak = spark.createDataFrame([(1, "ambiguous"), (2, "ambiguous"), (3, "positive_eee"), (4, "negative_near")], "rec_id long, label_status string")
    scored = spark.createDataFrame([(1, "EEE"), (2, "EEE"), (3, "other")], "rec_id long, category string")
    assert {tuple(r) for r in reports.weak_vs_model(weak, scored).collect()} == {("ambiguous", "EEE", 2), ("positive_eee", "other", 1)}
