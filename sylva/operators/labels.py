"""Weak labels from keyword rules, and labels from department lists.

The lexicon is a rules table (a few hundred patterns at most).  It is read
once on the driver, its size checked, and turned into Column expressions.
One regular expression finds the words of a record at which any pattern can
begin; only the patterns that such a word admits are tried on their own.  No
Python runs per record and no records x patterns cross join is ever built.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sylva.functions.text import combine_text

MAX_LEXICON_ROWS = 10_000
TOTAL_SENTINEL = -1

TOPIC_LISTS = ("eee", "geology", "social", "general")

@dataclass(frozen=True)
class Rule:
    term_id: int
    list_name: str
    match_kind: str
    pattern: str


def load_rules(lexicon: DataFrame) -> list[Rule]:
    """Bring the (small, bounded) rules table to the driver."""
    rows = lexicon.select("term_id", "list_name", "match_kind", "pattern").limit(MAX_LEXICON_ROWS + 1).collect()
    if len(rows) > MAX_LEXICON_ROWS:
        raise ValueError(f"lexicon has more than {MAX_LEXICON_ROWS} rules")
    return sorted((Rule(r.term_id, r.list_name, r.match_kind, r.pattern) for r in rows), key=lambda r: r.term_id)


def topic_rules(rules: list[Rule]) -> list[Rule]:
    return [r for r in rules if r.match_kind == "regex" and r.list_name in TOPIC_LISTS]


REGEX_META = set("\\()[]{}.*+?|^$")


def required_literal(pattern: str) -> str:
    """A literal that every match of ``pattern`` contains ('' when none is certain).

    Reads the literal characters after a leading word boundary up to the
    first regular-expression construct; a character followed by an
    optional quantifier is not required.  Patterns with alternation give ''.
    """
    if "|" in pattern:
        return ""
    body = pattern[2:] if pattern.startswith("\\b") else pattern
    out = []
    for i, ch in enumerate(body):
        if ch in REGEX_META:
            if ch in "?*{" and out:
                out.pop()
            break
        out.append(ch)
    return "".join(out)


def pattern_matches(text: Column, pattern: str) -> Column:
    """``text`` contains a match of ``pattern``.

    A plain substring test on the pattern's required literal runs first on
    Spark's UTF-8 bytes; the regular expression is evaluated only where that
    literal occurs.
    """
    literal = required_literal(pattern)
    if literal:
        return text.contains(literal) & text.rlike(pattern)
    return text.rlike(pattern)


def any_literal(literals: set[str]) -> str:
    """A regular expression for the longest of ``literals`` that occurs at a place.

    Common beginnings are factored out, so a place is given up at the first
    character that fits none of them.
    """
    branches = [
        re.escape(first) + any_literal({literal[1:] for literal in same})
        for first, same in groupby(sorted(literals - {""}), key=lambda literal: literal[0])
    ]
    if not branches:
        return ""
    return "(?:" + "|".join(branches + [""] * ("" in literals)) + ")"


def with_matched_terms(records: DataFrame, text: str, rules: list[Rule]) -> DataFrame:
    """``records`` with ``matched``: the ids of the rules whose pattern occurs in column ``text``, each once.

    Patterns that start at a word boundary with literal characters share one
    search for those characters.  A pattern that goes on after them is then
    tried only on texts that have them.  Any other pattern is tried on every
    text.  A null text matches nothing.

    The terms leave through a generator with one row per record.  Spark does
    not move a filter on them below it, which would repeat the whole search
    for every mention of the terms in the filter.
    """
    literals = {r.term_id: required_literal(r.pattern) for r in rules if r.pattern.startswith("\\b")}
    shared = set(literals.values()) - {""}
    found = F.col("_literals")

    def occurs(rule: Rule) -> Column:
        literal = literals.get(rule.term_id)
        if not literal:
            return pattern_matches(F.col(text), rule.pattern)
        # the search reports the longest literal at a place, which stands for its own beginnings too
        begins = reduce(or_, [F.array_contains(found, other) for other in sorted(shared) if other.startswith(literal)])
        return begins if rule.pattern == "\\b" + literal else begins & F.col(text).rlike(rule.pattern)

    search = F.lit("\\b(?=(" + any_literal(shared) + "))")
    hits = F.array_distinct(F.regexp_extract_all(text, search, F.lit(1))) if shared else F.array().cast("array<string>")
    terms = F.array(*[F.when(occurs(r), F.lit(r.term_id)) for r in rules]).cast("array<bigint>")
    searched = records.withColumn("_literals", hits)
    return searched.select(*records.columns, F.explode(F.array(F.array_compact(terms))).alias("matched"))


def status_column(n_eee: Column, is_geo: Column, is_social: Column, is_general: Column) -> Column:
    """Label status; the first rule that holds wins."""
    flagged = is_geo | is_social | is_general
    return (
        F.when((n_eee >= 2) & ~flagged, F.lit("positive_eee"))
        .when(is_general, F.lit("negative_general"))
        .when((n_eee == 0) & (is_geo | is_social), F.lit("negative_near"))
        .when(n_eee == 0, F.lit("negative_clear"))
        .otherwise(F.lit("ambiguous"))
    )


def category_of(status: Column) -> Column:
    return (
        F.when(status == "positive_eee", F.lit("EEE"))
        .when(status.isin("negative_general", "negative_near", "negative_clear"), F.lit("other"))
        .otherwise(F.lit(None).cast("string"))
    )


def weak_labels(clean: DataFrame, rules: list[Rule], keep: tuple[str, ...] = ()) -> DataFrame:
    """Keyword counts, topic flags and provisional label of every clean record.

    Matching runs on the lower-cased combined title and abstract.  A pattern
    counts once per record however often it occurs.  The matched term ids
    are kept in ``matched`` for per-pattern statistics.
    """
    rules = topic_rules(rules)
    lists = {name: {r.term_id for r in rules if r.list_name == name} for name in TOPIC_LISTS}

    def hits(name: str) -> Column:
        ids = sorted(lists[name])
        if not ids:
            return F.lit(0)
        return F.size(F.array_intersect(F.col("matched"), F.array(*[F.lit(i).cast("bigint") for i in ids])))

    with_text = clean.select(
        "rec_id",
        "institution",
        *keep,
        combine_text(F.col("title"), F.col("abstract")).alias("combined_text"),
    )
    lowered = with_text.withColumn("_lower", F.lower(F.col("combined_text")))
    matched = with_matched_terms(lowered, "_lower", rules).drop("_lower")
    flagged = (
        matched.withColumn("n_eee", hits("eee").cast("int"))
        .withColumn("is_geo", hits("geology") > 0)
        .withColumn("is_social", hits("social") > 0)
        .withColumn("is_general", hits("general") > 0)
    )
    labelled = flagged.withColumn(
        "label_status", status_column(F.col("n_eee"), F.col("is_geo"), F.col("is_social"), F.col("is_general"))
    ).withColumn("category", category_of(F.col("label_status")))
    return labelled


WEAK_LABEL_COLUMNS = [
    "rec_id",
    "institution",
    "combined_text",
    "n_eee",
    "is_geo",
    "is_social",
    "is_general",
    "label_status",
    "category",
]


def rule_coverage(labelled: DataFrame) -> DataFrame:
    """Rule hits and conflicts per institution plus an overall row (null institution)."""
    n_eee, geo, social, general = F.col("n_eee"), F.col("is_geo"), F.col("is_social"), F.col("is_general")
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.count_if((n_eee >= 2) & ~(geo | social | general)).alias("eee_2plus_clean"),
        F.count_if(n_eee == 1).alias("eee_1"),
        F.count_if(n_eee == 0).alias("eee_0"),
        F.count_if(geo & (n_eee == 0)).alias("geo_neg"),
        F.count_if(social & (n_eee == 0)).alias("social_neg"),
        F.count_if(general & (n_eee == 0)).alias("general_neg"),
        F.count_if((n_eee >= 1) & geo).alias("conflict_geo"),
        F.count_if((n_eee >= 1) & social).alias("conflict_social"),
        F.count_if((n_eee >= 1) & general).alias("conflict_general"),
    ]
    names = [
        "n", "eee_2plus_clean", "eee_1", "eee_0", "geo_neg", "social_neg", "general_neg",
        "conflict_geo", "conflict_social", "conflict_general",
    ]
    rolled = labelled.rollup("institution").agg(*aggs)
    return rolled.select("institution", *[F.col(c).cast("bigint") for c in names])


def pattern_hits(labelled: DataFrame, rules: list[Rule], lexicon: DataFrame) -> DataFrame:
    """Clean records matched by each topic pattern, with their share.

    One pass: every record emits its matched term ids plus a sentinel id
    that counts the records themselves, so the total needs no second scan
    and no join against a one-row table.  The aggregate is keyed by term id
    and has at most one row per lexicon rule.
    """
    topic_ids = [r.term_id for r in topic_rules(rules)]
    sentinel = F.lit(TOTAL_SENTINEL).cast("bigint")
    counts = (
        labelled.select(F.explode(F.array_union(F.array(sentinel), F.col("matched"))).alias("term_id"))
        .groupBy("term_id")
        .agg(F.count(F.lit(1)).alias("n_docs"))
    )
    patterns = lexicon.where(F.col("term_id").isin(topic_ids)).select("term_id", "list_name", "pattern")
    everything = Window.partitionBy()
    joined = counts.join(patterns, on="term_id", how="full").withColumn(
        "n_total", F.max(F.when(F.col("term_id") == sentinel, F.col("n_docs"))).over(everything)
    )
    return joined.where(F.col("term_id") != sentinel).select(
        "term_id",
        "list_name",
        "pattern",
        F.coalesce(F.col("n_docs"), F.lit(0)).cast("bigint").alias("n_docs"),
        (F.coalesce(F.col("n_docs"), F.lit(0)) / F.col("n_total")).alias("share"),
    )


def label_counts(labelled: DataFrame) -> DataFrame:
    """Composition of provisional labels per institution."""
    per = labelled.groupBy("institution", "label_status").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("institution")
    return per.select(
        "institution",
        "label_status",
        category_of(F.col("label_status")).alias("category"),
        F.col("n").cast("bigint"),
        (F.col("n") / F.sum("n").over(w)).alias("share"),
    )


def program_labels(clean: DataFrame, rules: list[Rule]) -> DataFrame:
    """Labels from the department: listed EEE programs positive, listed keywords negative."""
    positives = [r.pattern for r in rules if r.list_name == "program_positive"]
    negatives = [r.pattern for r in rules if r.list_name == "program_negative"]
    dept = F.col("department")
    is_pos = dept.isin(positives) if positives else F.lit(False)
    is_neg = F.lit(False)
    for p in negatives:
        is_neg = is_neg | dept.rlike(p)
    status = (
        F.when(dept.isNull(), F.lit("unlabeled"))
        .when(is_pos, F.lit("positive"))
        .when(is_neg, F.lit("negative"))
        .otherwise(F.lit("unlabeled"))
    )
    return clean.select("rec_id", "department", status.alias("label_status")).withColumn(
        "category",
        F.when(F.col("label_status") == "positive", F.lit("EEE"))
        .when(F.col("label_status") == "negative", F.lit("other"))
        .otherwise(F.lit(None).cast("string")),
    )


def department_profile(labelled: DataFrame) -> DataFrame:
    """Provisional label mix per department (null department as its own row)."""
    cat = F.col("category")
    return (
        labelled.groupBy("department")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(cat == "EEE").alias("n_positive"),
            F.count_if(cat == "other").alias("n_negative"),
            F.count_if(cat.isNull()).alias("n_ambiguous"),
        )
        .select(
            "department",
            F.col("n").cast("bigint"),
            F.col("n_positive").cast("bigint"),
            F.col("n_negative").cast("bigint"),
            F.col("n_ambiguous").cast("bigint"),
            (F.col("n_positive") / F.col("n")).alias("positive_share"),
        )
    )
