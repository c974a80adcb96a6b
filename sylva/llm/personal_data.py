"""Personal data in texts: e-mail and IP addresses, payment cards and phone numbers.

Strict patterns with their checks (ranges, digit counts, the Luhn sum) give
spans that are always taken.  Loose generators propose more, overlapping
spans: anything around an ``@`` or a spelled-out "at", and any run of digits
and separators.  Boosted trees judge the proposals by their format and by
what stands around them.  They learn from the corpus itself: the spans that
the strict patterns confirm are rewritten in ways that these patterns miss
(a phone number without its "+", "[at]" for "@") and are then positive.  A
threshold per kind, set on held-out proposals, decides which further spans
count.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left
from collections.abc import Callable
from dataclasses import dataclass, field
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier, GBTClassificationModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sylva.llm.spans import SPANS, Span, count_kind, join_spans
from sylva.session import materialise, ship_package
from sylva.sources.tables import table_path

KINDS = ["email", "ip", "card", "phone"]
#: Distinct examples that one task of the fit reads.
ROWS_PER_TASK = 50_000
#: Share of right proposals that a kind's threshold must reach on held-out ones.
PRECISION = 0.95

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]*")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LOOSE_MAIL = re.compile(r"(?:@|[\[(] ?at ?[\])])", re.IGNORECASE)
_LOOSE_LOCAL = re.compile(r"[\w.%+-]+$")
_LOOSE_HOST = re.compile(r" ?[\w-]+(?:(?:\.| ?[\[(] ?dot ?[\])] ?)[\w-]+)*", re.IGNORECASE)
_LOOSE_NUMBER = re.compile(r"[+(]?[0-9][0-9().\[\]\x20-]{5,}")


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> list[Span]:
    """Addresses from the ``@`` outwards, so that long runs of letters are not searched again and again."""
    found, free, at = [], 0, text.find("@")
    backwards = text[::-1] if at >= 0 else ""
    while at >= 0:
        start = at - len(_LOCAL.match(backwards, len(text) - at, len(text) - free)[0])
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            found.append(("email", start, domain.end()))
            free = domain.end()
        at = text.find("@", max(at + 1, free))
    return found


def strict_spans(text: str) -> list[Span]:
    """Spans in order of start, then kind.  Spans of one kind never overlap; a match that fails its check is dropped."""
    found = _emails(text)
    for m in _IP.finditer(text):
        if all(len(part) < 4 and int(part) < 256 for part in (p.lstrip("0") or "0" for p in m[0].split("."))):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = _digits(m[0])
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 10 <= len(_digits(m[0])) <= 15:
            found.append(("phone", *m.span()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def proposals(text: str) -> list[Span]:
    """Spans that might be personal data, many of them wrong, some of them overlapping."""
    found = []
    for m in _LOOSE_MAIL.finditer(text):
        first = max(0, m.start() - 64)
        left, right = _LOOSE_LOCAL.search(text[first : m.start()].rstrip()), _LOOSE_HOST.match(text, m.end(), m.end() + 64)
        if left and right:
            found.append(("email", first + left.start(), right.end()))
    for m in _LOOSE_NUMBER.finditer(text):
        end = m.start() + len(m[0].rstrip(" ().[]-"))
        numbers = re.findall("[0-9]+", text[m.start() : end])
        digits = sum(map(len, numbers))
        dots = text.count(".", m.start(), end)
        if dots == 3 and len(numbers) == 4 and all(len(n) < 4 and int(n) < 256 for n in numbers):
            found.append(("ip", m.start(), end))
        if 12 <= digits <= 19 and passes_luhn("".join(numbers)):
            found.append(("card", m.start(), end))
        if 7 <= digits <= 15:
            found.append(("phone", m.start(), end))
    return found


def vary(kind: str, found: str) -> str:
    """A confirmed span as people also write it, in one of three ways that its strict pattern misses."""
    way = zlib.crc32(found.encode()) % 3
    if kind == "email":
        return found.replace("@", ("[at]", " [at] ", " (at) ")[way])
    if kind == "ip":
        return found.replace(".", ("[.]", " . ", ". ")[way])
    if kind == "card":
        digits = _digits(found)
        return (".", "  ", " - ")[way].join(digits[k : k + 4] for k in range(0, len(digits), 4))
    national = re.sub(r"^\+[0-9]{1,3}[\x20.-]+", "", found)
    return (found[1:], national, re.sub(r"[\x20.-]+", ".-"[len(found) % 2], national.lstrip("+")))[way].lstrip("+")


def rewrite(text: str) -> tuple[str, list[Span]]:
    """``text`` with its strict spans varied, and where they stand in it."""
    pieces, spans, at, size = [], [], 0, 0
    for kind, start, end in strict_spans(text):
        if start < at:  # another kind has the same place
            spans.append((kind, *spans[-1][1:]))
            continue
        varied = vary(kind, text[start:end])
        size += start - at
        spans.append((kind, size, size + len(varied)))
        pieces += [text[at:start], varied]
        at, size = end, size + len(varied)
    return "".join([*pieces, text[at:]]), spans


def touching(spans: list[Span]) -> Callable[[Span], bool]:
    """A test whether a span overlaps any of ``spans``, by one search among their starts."""
    ordered = sorted(span[1:] for span in spans)
    starts, reach = [start for start, _ in ordered], list(accumulate((end for _, end in ordered), max))

    def touches(span: Span) -> bool:
        before = bisect_left(starts, span[2])
        return before > 0 and reach[before - 1] > span[1]

    return touches


def open_proposals(text: str, strict: list[Span]) -> list[Span]:
    """Proposals that do not touch a strict span."""
    taken = touching(strict)
    return [p for p in dict.fromkeys(proposals(text)) if not taken(p)]


def describe(text: str, span: Span) -> list[float]:
    """Format and surroundings of a proposal."""
    kind, start, end = span
    inside, before, after = text[start:end], text[max(0, start - 24) : start], text[end : end + 8]
    parts = re.findall("[0-9]+", inside)
    words = before.lower()
    return [
        KINDS.index(kind), len(inside), sum(map(len, parts)), len(parts), max(map(len, parts), default=0), min(map(len, parts), default=0),
        inside.count("."), inside.count("-"), inside.count(" "), inside.count("("), inside.count("["), inside.startswith("+"), inside.count("@"),
        sum(map(str.isalpha, inside)), inside.rfind(".") - inside.find("@"), before[-1:].isalnum(), before[-1:] in " \n", after[:1].isalnum(),
        any(w in words for w in ("mail", "contact", "write")), any(w in words for w in ("phone", "tel", "call", "fax", "mobile")),
        any(w in words for w in ("card", "visa", "account", "pay")), any(w in words for w in ("version", "section", "no.", "isbn", "v.")),
    ]


@dataclass
class Judge:
    """Boosted trees as nested tuples (feature, limit, left, right) with numbers as leaves, and a threshold per kind."""

    trees: list = field(default_factory=list)
    weights: list[float] = field(default_factory=list)
    thresholds: dict[str, float] = field(default_factory=dict)

    def score(self, features: list[float]) -> float:
        total = 0.0
        for tree, weight in zip(self.trees, self.weights):
            while isinstance(tree, tuple):
                tree = tree[2] if features[tree[0]] <= tree[1] else tree[3]
            total += weight * tree
        return 1 / (1 + np.exp(-2 * total))

    def find(self, text: str) -> list[tuple[str, int, int, bool]]:
        """Strict spans (flagged true) and proposals above the threshold that do not touch a strict span."""
        strict = strict_spans(text)
        found = [(*span, True) for span in strict]
        for span in open_proposals(text, strict) if self.thresholds else ():
            if self.score(describe(text, span)) >= self.thresholds.get(span[0], 2.0):
                found.append((*span, False))
        return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def _tree(node) -> tuple | float:
    if node.subtreeDepth() == 0:
        return node.prediction()
    return node.split().featureIndex(), node.split().threshold(), _tree(node.leftChild()), _tree(node.rightChild())


EXAMPLES = T.ArrayType(
    T.StructType([T.StructField("label", T.DoubleType()), T.StructField("kind", T.StringType()), T.StructField("features", T.ArrayType(T.DoubleType()))])
)


@F.pandas_udf(EXAMPLES)
def _examples(texts: pd.Series) -> pd.Series:
    def of(text: str) -> list[tuple]:
        text, varied = rewrite(text)
        right = {kind: touching([span for span in varied if span[0] == kind]) for kind in KINDS}
        return [
            (float(right[p[0]](p)), p[0], list(map(float, describe(text, p)))) for p in open_proposals(text, strict_spans(text))
        ]

    return texts.map(lambda text: of(text or ""))


def count_examples(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The proposals of all documents as examples: ``held`` for a quarter of the texts, ``label``, ``kind``, ``features``.

    Equal examples are one row with their number as ``weight``.
    """
    ship_package(docs.sparkSession)
    held = F.pmod(F.xxhash64(text_col), F.lit(4)) == 0
    examples = docs.select(held.alias("held"), F.explode(_examples(F.col(text_col))).alias("e")).select("held", "e.*")
    return examples.groupBy("held", "label", "kind", "features").agg(F.count("*").cast("double").alias("weight"))


def fit_thresholds(scored: DataFrame) -> dict[str, float]:
    """The lowest threshold per kind from which on the share of right proposals is ``PRECISION``.

    ``scored`` has kind, label, weight and score.
    """
    # the leaves of a few small trees add up to few distinct scores, so a window over one kind is small
    totals = scored.groupBy("kind", "score").agg(F.sum(F.col("label") * F.col("weight")).alias("right"), F.sum("weight").alias("n"))
    falling = Window.partitionBy("kind").orderBy(F.desc("score"))
    above = falling.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    share = F.sum("right").over(above) / F.sum("n").over(above)
    # halfway to the next score, as unseen forms score between the seen ones
    limit = (F.col("score") + F.lead("score", 1, 0.0).over(falling)) / 2
    limits = totals.select("kind", share.alias("share"), limit.alias("limit")).where(F.col("share") >= PRECISION)
    return {row["kind"]: row["least"] for row in limits.groupBy("kind").agg(F.min("limit").alias("least")).collect()}


def train_judge(docs: DataFrame, text_col: str = "text") -> Judge:
    """Fit boosted trees and their thresholds on the proposals of all documents.

    Without proposals of both classes the judge adds nothing to the strict spans.
    """
    examples = materialise(count_examples(docs, text_col))
    # few partitions keep the many short passes of the fit short
    examples = examples.coalesce(1 + examples.count() // ROWS_PER_TASK)
    train = examples.where("not held").select("label", "weight", array_to_vector("features").alias("features"))
    if train.select("label").distinct().count() < 2:
        return Judge()
    model: GBTClassificationModel = GBTClassifier(maxIter=10, maxDepth=3, stepSize=0.3, seed=7, weightCol="weight").fit(train)
    judge = Judge([_tree(tree._call_java("rootNode")) for tree in model.trees], list(model.treeWeights))

    @F.pandas_udf("double")
    def score(features: pd.Series) -> pd.Series:
        return features.map(judge.score).astype(float)

    judge.thresholds = fit_thresholds(examples.where("held").withColumn("score", score("features")))
    return judge


FOUND = T.ArrayType(T.StructType([*SPANS.elementType.fields, T.StructField("strict", T.BooleanType())]))


def find_personal_data(docs: DataFrame, judge: Judge, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``found``, the array of spans, of every row; a null text has none."""
    ship_package(docs.sparkSession)

    @F.pandas_udf(FOUND)
    def find(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: judge.find(text or ""))

    return docs.select(F.col(id_col), find(F.col(text_col)).alias("found"))


def personal_data_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find e-mail addresses, IP addresses, payment cards and phone numbers in every document."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    found = find_personal_data(docs, train_judge(docs))
    strict = F.filter("found", lambda s: s["strict"])
    return found.select(
        "doc_id",
        *[count_kind(strict, kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(join_spans(strict), 256).alias("base_sha256"),
        join_spans(F.col("found")).alias("spans"),
    )
