"""Periodic runs of words: stretches that repeat one sequence of words at least three times in a row.

The search builds a dictionary of basic factors.  Every sequence of 1, 2, 4,
8, ... words of a text gets a name, made from the names of its two halves,
such that equal sequences have equal names.  Two successive occurrences of a
sequence of length L that lie within 2L words of each other's bounds differ
by a period of the words they cover, and the occurrences in such a stretch
form an arithmetic progression: neighbouring positions all have the same
distance to their successor.  A stretch of equal distances therefore extends
to one run, and each run is taken from the one length whose distances lie
between L/2 and L, which leaves no duplicates.

A sequence that occurs only once in its text can't be part of a run, nor can
a longer one that holds it, so positions drop out quickly: ordinary text is
done after a few lengths.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sylva.llm.words import hash_words, mix, utf8_texts
from sylva.session import ship_package

#: Texts are searched together until they hold this many bytes; a longer text is searched alone.
GROUP_BYTES = 4 << 20
RUNS = "array<struct<start:long,length:long,period:long>>"


def find_runs(names: np.ndarray, least_words: int = 24, least_repeats: int = 3) -> np.ndarray:
    """Rows of start, length and period of every maximal run in a sequence of words, by start and then period.

    ``names`` holds an integer per word, equal for equal words.  A run spans
    at least ``least_words`` words and ``least_repeats`` (3 or more) periods.
    """
    found = [np.empty((0, 3), dtype=np.int64)]
    places = np.arange(len(names))
    length = 1
    while len(places):
        order = np.argsort(names, kind="stable")
        same = names[order[1:]] == names[order[:-1]]
        distance = np.zeros(len(places), dtype=np.int64)
        distance[order[:-1]] = np.where(same, places[order[1:]] - places[order[:-1]], 0)
        found.append(_extend(places, distance, length, least_words, least_repeats))

        repeated = np.zeros(len(places), dtype=bool)
        repeated[order[1:]] = same
        repeated[order[:-1]] |= same
        places, names = places[repeated], names[repeated]
        # the second half of the sequence of twice the length must be repeated too
        after = np.searchsorted(places, places + length)
        whole = after < len(places)
        whole[whole] = places[after[whole]] == places[whole] + length
        names = mix(names[whole] + np.uint64(length)) + names[after[whole]]
        places = places[whole]
        length *= 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _extend(places: np.ndarray, distance: np.ndarray, length: int, least_words: int, least_repeats: int) -> np.ndarray:
    """Runs from stretches of neighbouring places whose sequences recur at one distance."""
    near = (distance > length // 2) & (distance <= length)
    places, distance = places[near], distance[near]
    if not len(places):
        return np.empty((0, 3), dtype=np.int64)
    breaks = np.flatnonzero((np.diff(places) != 1) | (np.diff(distance) != 0))
    first, last = np.append(0, breaks + 1), np.append(breaks, len(places) - 1)
    period = distance[first]
    span = places[last] - places[first] + length + period
    long = (span >= least_words) & (span >= least_repeats * period)
    return np.stack([places[first], span, period], axis=1)[long]


def collapse(text: bytes, runs: np.ndarray) -> bytes:
    """The words of ``text`` joined by one space, each run cut down to its first period."""
    words = text.split()
    if len(runs):
        change = np.zeros(len(words) + 1, dtype=np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        words = compress(words, (np.cumsum(change) == 0).tolist())
    return b" ".join(words)


def _groups(texts: Iterable[bytes]) -> Iterator[list[bytes]]:
    group, size = [], 0
    for text in texts:
        if group and size + len(text) > GROUP_BYTES:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    yield group


def search_texts(texts: list[bytes], least_words: int = 24, least_repeats: int = 3) -> Iterator[tuple[np.ndarray, bytes]]:
    """Runs and collapsed text of every text.  Short texts are searched together, as one sequence with words of their own."""
    for group in _groups(texts):
        hashes = [hash_words(text, fold_case=False)[0] for text in group]
        sizes = np.array([len(h) for h in hashes], dtype=np.int64)
        starts = sizes.cumsum() - sizes
        if group:
            own = mix(np.repeat(np.arange(1, len(group) + 1, dtype=np.uint64), sizes))
            runs = find_runs(mix(np.concatenate(hashes) ^ own), least_words, least_repeats)
            edges = np.searchsorted(runs[:, 0], np.append(starts, sizes.sum()))
        for k, text in enumerate(group):
            inside = runs[edges[k] : edges[k + 1]] - [starts[k], 0, 0]
            yield inside, collapse(text, inside)


def periodic_runs(docs: DataFrame, text_col: str = "text", least_words: int = 24, least_repeats: int = 3) -> DataFrame:
    """``docs`` with a struct column ``repetition`` of ``runs`` and ``collapsed``; a column of that name is replaced.

    Words are separated by spaces, tabs and line breaks and compared as they
    are.  ``runs`` lists start (word number from 0), length in words and
    smallest period of every stretch of at least ``least_words`` words and
    ``least_repeats`` periods that no neighbouring word extends, by start
    and then period.  ``collapsed`` is the text without the words that lie
    in a run after its first period, joined by single spaces.  A null or
    wordless text has no runs and collapses to the empty text.
    """
    if least_repeats < 3:
        raise ValueError("runs of fewer than three periods are not searched for")
    ship_package(docs.sparkSession)

    @F.arrow_udf(f"runs {RUNS}, collapsed string")
    def search(texts: pa.Array) -> pa.Array:
        runs, collapsed = [], []
        for found, text in search_texts(utf8_texts(texts), least_words, least_repeats):
            runs.append(found)
            collapsed.append(text)
        offsets = np.cumsum([0, *map(len, runs)])
        rows = np.concatenate([np.empty((0, 3), dtype=np.int64), *runs])
        entries = pa.StructArray.from_arrays([pa.array(rows[:, k]) for k in range(3)], ["start", "length", "period"])
        lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), entries)
        return pa.StructArray.from_arrays([lists, pa.array(collapsed, pa.string())], ["runs", "collapsed"])

    # Spark repeats a deterministic function for every use of its result
    return docs.withColumn("repetition", search.asNondeterministic()(F.col(text_col)))


def strongest_run(runs: Column) -> Column:
    """The run with the most periods; of equals the first to start, then the shortest period.  Null if there is none."""

    def better(best: Column, run: Column) -> Column:
        # runs come by start and period, so an equal one never replaces an earlier one
        more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | more, run).otherwise(best)

    return F.reduce(runs, F.lit(None).cast("struct<start:long,length:long,period:long>"), better)


def describe_runs(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per row of the result of ``periodic_runs``: number of runs, the strongest one, and digests of runs and collapsed text."""
    runs = F.col("repetition.runs")
    lines = F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = docs.select(
        F.col(id_col),
        F.size(runs).cast("long").alias("n_runs"),
        strongest_run(runs).alias("strongest"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("repetition.collapsed", 256).alias("collapsed_sha256"),
    )
    exponent = F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli")
    return found.select(id_col, "n_runs", "strongest.*", exponent, "runs_sha256", "collapsed_sha256")
