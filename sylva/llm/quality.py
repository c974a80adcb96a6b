"""Document quality rules learned from labelled statistics.

Every text is reduced to counts (words, symbols, repeated lines, repeated
eight-word passages and the like).  On a labelled sample, sequential covering
learns a decision list for poor documents: a conjunction of thresholds is
grown by information gain on two thirds of the rows, pruned on the rest, and
kept if it is precise there; rows it covers are set aside and the search goes
on.  The list becomes one ordered Spark conditional expression that people
can read.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sylva.llm.words import WHITE_SPACE, hash_words, mix
from sylva.session import ship_package
from sylva.sources.tables import table_path

SYMBOLS = b"#*$%&|<>"
WINDOW = 8
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct_words", "n_capitals", "n_marks"]
#: The rules are learned from about this many labelled documents at most.
SAMPLE_ROWS = 20_000


def count_text(text: bytes) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one text."""
    words, _ = hash_words(text, fold_case=False)
    windows = words[: max(0, len(words) - WINDOW + 1)]
    for k in range(1, WINDOW):
        windows = mix(windows) + words[k : len(windows) + k]
    _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
    repeated = np.flatnonzero(times[which] > 1)
    inside = np.zeros(len(words) + 1, dtype=np.int64)
    inside[repeated] += 1
    inside[repeated + WINDOW] -= 1
    lines = [line for line in text.split(b"\n") if line.strip()]
    bare = text.translate(None, WHITE_SPACE)
    return (
        len(words),
        int(((np.frombuffer(bare, np.uint8) & 0xC0) != 0x80).sum()),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        int((inside.cumsum() > 0).sum()),
        len(lines),
        len(np.unique(words)),
        len(text) - len(text.translate(None, bytes(range(65, 91)))),
        len(text) - len(text.translate(None, b".,;:!?")),
    )


COUNT_TYPE = T.StructType([T.StructField(name, T.LongType()) for name in COUNTS])


@F.pandas_udf(COUNT_TYPE)
def count_texts(texts: pd.Series) -> pd.DataFrame:
    """``COUNTS`` of each whole text; a null text counts as empty, with all counts 0."""
    return pd.DataFrame([count_text((text or "").encode()) for text in texts], columns=COUNTS)


def text_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and the ``COUNTS`` of every row."""
    ship_package(docs.sparkSession)
    return docs.select(F.col(id_col), count_texts(F.col(text_col)).alias("counts")).select(id_col, "counts.*")


def _measures(get) -> dict:
    """Length and rates per word or line, from a function that gives the count of a name."""
    words, lines = get("n_words") + 1, get("n_lines") + 1
    return {
        "words": words,
        "word length": get("word_chars") / words,
        "symbols per word": get("n_symbols") / words,
        "repeated lines": get("n_dup_lines") / lines,
        "repeated passages": get("n_repeat_words") / words,
        "distinct words": get("n_distinct_words") / words,
        "capitals per word": get("n_capitals") / words,
        "marks per word": get("n_marks") / words,
        "words per line": words / lines,
    }


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool
    limit: float

    def __call__(self, measures):
        value = measures[self.measure]
        return value > self.limit if self.above else value <= self.limit


Rule = tuple[Condition, ...]


def _covers(rule: Rule, measures: dict) -> np.ndarray:
    out = np.ones(len(measures["words"]), dtype=bool)
    for condition in rule:
        out &= condition(measures)
    return out


def _grow(measures: dict, poor: np.ndarray) -> Rule:
    """Add the condition of the highest gain until the rule covers poor rows only or nothing gains."""
    rule: Rule = ()
    covered = np.ones(len(poor), dtype=bool)
    while len(rule) < 4 and poor[covered].mean() < 1:
        before, best, choice = np.log2(poor[covered].mean()), 0.0, None
        for name, values in measures.items():
            for limit in np.unique(np.quantile(values[covered], np.linspace(0, 1, 65))):
                for above in (True, False):
                    inside = covered & ((values > limit) if above else (values <= limit))
                    good = (inside & poor).sum()
                    gain = good * (np.log2(good / inside.sum()) - before) if good else 0.0
                    if gain > best + 1e-9:
                        best, choice = gain, Condition(name, above, float(limit))
        if choice is None:
            break
        rule += (choice,)
        covered &= choice(measures)
    return rule


def learn_rules(counts: dict[str, np.ndarray], poor: np.ndarray, precision: float = 0.9, support: int = 5) -> list[Rule]:
    """Decision list for poor rows.

    A rule stays if, on rows not used to grow it, at least ``support`` rows
    are covered and ``precision`` of them are poor.  Without poor rows, or
    with nothing but poor rows, the list is empty.
    """
    measures = _measures(lambda name: counts[name].astype(float))
    fold = np.arange(len(poor)) % 3 == 2
    left, rules = np.ones(len(poor), dtype=bool), []

    def part(rows):
        return {name: values[rows] for name, values in measures.items()}, poor[rows]

    while True:
        grown, held = part(left & ~fold), part(left & fold)
        if not grown[1].any() or grown[1].all():
            return rules
        rule, options = _grow(*grown), []
        for length in range(1, len(rule) + 1):
            covered = _covers(rule[:length], held[0])
            right, n = (held[1] & covered).sum(), covered.sum()
            if n >= support and right >= precision * n:
                options.append(((2 * right - n) / n, n, length))
        if not options:
            return rules
        rules.append(rule[: max(options)[2]])
        left &= ~_covers(rules[-1], measures)


def verdict(rules: list[Rule]) -> Column:
    """The decision list over the ``COUNTS`` columns: false for rows that a rule finds poor, else true."""
    measures = _measures(lambda name: F.col(name).cast("double"))
    decision = F.when(F.lit(False), False)
    for rule in rules:
        test = F.lit(True)
        for condition in rule:
            test = test & condition(measures)
        decision = decision.when(test, False)
    return decision.otherwise(True)


def fit_rules(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """Learn from the texts of about ``sample_rows`` labelled documents, drawn by a hash of their id (``quality`` 0 is poor)."""
    labelled = labels.where("doc_id is not null and quality is not null").select("doc_id", "quality")
    total = max(labelled.count(), 1)
    drawn = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(total)) < sample_rows).toDF("label_id", "quality")
    texts = docs.select("doc_id", "text").join(F.broadcast(drawn), F.col("doc_id") == F.col("label_id"))
    rows = text_counts(texts).join(F.broadcast(drawn), F.col("doc_id") == F.col("label_id")).toPandas().sort_values(["doc_id", *COUNTS])
    return learn_rules({name: rows[name].to_numpy() for name in COUNTS}, rows["quality"].to_numpy() == 0)


#: Too short to judge, or more than 30% of the words in repeated passages.
BASE_FAILED = "n_words < 20 or 100 * n_repeat_words > 30 * n_words"


def judge(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """``doc_id``, counts, ``base_failed`` and ``kept`` (neither failed nor found poor by the rules) of every row."""
    judged = text_counts(docs).withColumn("base_failed", F.expr(BASE_FAILED))
    return judged.withColumn("kept", ~F.col("base_failed") & verdict(rules))


def drop_poor(docs: DataFrame, rules: list[Rule], text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``judge`` would keep, unchanged."""
    ship_package(docs.sparkSession)
    counted = docs.select(F.struct("*").alias("row"), count_texts(F.col(text_col)).alias("counts")).select("row", "counts.*")
    return counted.where(~F.expr(BASE_FAILED) & verdict(rules)).select("row.*")


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the words, symbols and repetitions of every document and say whether it is good enough to keep."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    rules = fit_rules(docs, spark.read.parquet(table_path(tables_dir, "labels")))
    return judge(docs, rules)
