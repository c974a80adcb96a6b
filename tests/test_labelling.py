from __future__ import annotations

import re

from compare import assert_same, duck
from pyspark.sql import functions as F

from sylva.operators import labels
from sylva.plans import labelling


def test_weak_label_corpus_matches_sql(spark, tables_dir):
    assert_same(labelling.weak_label_corpus(spark, tables_dir), duck(tables_dir), labelling.WEAK_LABEL_CORPUS_SQL)


def test_label_reports_match_sql(spark, tables_dir):
    con = duck(tables_dir)
    assert_same(labelling.rule_coverage(spark, tables_dir), con, labelling.RULE_COVERAGE_SQL)
    assert_same(labelling.lexicon_pattern_hits(spark, tables_dir), con, labelling.LEXICON_PATTERN_HITS_SQL)
    assert_same(
        labelling.label_counts_by_institution(spark, tables_dir), con, labelling.LABEL_COUNTS_BY_INSTITUTION_SQL
    )
    assert_same(labelling.program_labels(spark, tables_dir), con, labelling.PROGRAM_LABELS_SQL)
    assert_same(
        labelling.department_label_profile(spark, tables_dir), con, labelling.DEPARTMENT_LABEL_PROFILE_SQL
    )


def test_repeated_terms_do_not_add(spark):
    rules = [
        labels.Rule(1, "eee", "regex", r"\bspecies"),
        labels.Rule(2, "eee", "regex", r"\bhabitat"),
        labels.Rule(3, "general", "regex", r"\bnursing"),
        labels.Rule(4, "geology", "regex", r"\bsediment"),
    ]
    rows = [
        (1, "x", "Species habitat", None),
        (2, "x", "species species species habitat habitat", None),
        (3, "x", "species habitat nursing", None),
        (4, "x", "sediment cores", ""),
        (5, "x", None, None),
        (6, "x", "subspecies", "habitats of species"),
    ]
    clean = spark.createDataFrame(rows, "rec_id long, institution string, title string, abstract string")
    got = {
        r.rec_id: (r.n_eee, r.label_status, r.category)
        for r in labels.weak_labels(clean, rules).collect()
    }
    assert got[1] == (2, "positive_eee", "EEE")
    assert got[2] == got[1]
    assert got[3] == (2, "negative_general", "other")
    assert got[4] == (0, "negative_near", "other")
    assert got[5] == (0, "negative_clear", "other")
    assert got[6] == (2, "positive_eee", "EEE")


def test_word_boundary_needs_whole_word_start(spark):
    rules = [labels.Rule(1, "eee", "regex", r"\bcoral"), labels.Rule(2, "eee", "regex", r"\bniche")]
    clean = spark.createDataFrame(
        [(1, "x", "choral and coral", "niche"), (2, "x", "choral", "peniche")],
        "rec_id long, institution string, title string, abstract string",
    )
    got = dict(labels.weak_labels(clean, rules).select("rec_id", "n_eee").collect())
    assert got == {1: 2, 2: 0}
    assert clean.select(F.lit(1)).count() == 2


def test_shared_search_equals_one_search_per_pattern(spark):
    patterns = [
        r"\bbiodivers", r"\bbiodiversity\s+offset", r"\bbio", r"\btumou?r", r"\bco-management", r"\bland\s+claim",
        r"\bland", r"\blandscape", r"\bc\+\+", r"coral|reef", r"reef", r"\b(?:fish|fowl)", r"\bab*c", r"\baba", r"^soil",
    ]
    texts = [
        "biodiversity offset", "biodiversity  offsets and land", "a biodiverse landscape", "biology", "antibiotic tumor",
        "tumour", "tumo", "co-management of land\nclaims", "comanagement", "island claim", "c++ code", "corals", "a reef",
        "fowl play", "ac abbbc", "ababa", "soil", "wet soil", "", " ", "landlandscape land-landscape", "éland _land", None,
    ]
    rules = [labels.Rule(i, "eee", "regex", pattern) for i, pattern in enumerate(patterns)]
    frame = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    got = {r.id: r.matched for r in labels.with_matched_terms(frame, "text", rules).collect()}
    for i, text in enumerate(texts):
        expected = [r.term_id for r in rules if text is not None and re.search(r.pattern, text, re.ASCII)]
        if text and "é" in text:  # whether an accented letter is part of a word depends on the Java version
            one_by_one = [F.coalesce(F.lit(text).rlike(r.pattern), F.lit(False)) for r in rules]
            expected = [k for k, hit in enumerate(spark.range(1).select(*one_by_one).first()) if hit]
        assert got[i] == expected, text
    assert labels.with_matched_terms(frame, "text", []).where("size(matched) > 0").count() == 0


def test_a_filter_on_the_label_does_not_repeat_the_search(spark):
    clean = spark.createDataFrame(
        [(1, "a", "forest river", None), (2, "a", "forest and river soil", ""), (3, "a", "novel", None)],
        "rec_id long, institution string, title string, abstract string",
    )
    rules = [labels.Rule(1, "eee", "regex", r"\bforest"), labels.Rule(2, "geology", "regex", r"\bsoil")]
    ambiguous = labels.weak_labels(clean, rules).where("label_status = 'ambiguous'").select("rec_id", "is_geo")
    assert sorted(map(tuple, ambiguous.collect())) == [(1, False), (2, True)]
    assert ambiguous._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all") == 1
