"""Benchmark passages in documents, found by shared q-grams and confirmed by alignment.

A passage of length m that occurs with at most k edits shares at least
m + 1 - q - k*q of its q-grams with the text, and the shared q-grams lie on
diagonals (place in text minus place in passage) at most k apart.  Shared
q-grams are counted in overlapping diagonal bands; only bands that meet that
bound are aligned, within the band.  Characters are UTF-8 bytes of the
lower-cased (A-Z) text; places are reported in code points.

A text that repeats itself, such as a long line of dashes, shares each q-gram
many times over.  Whole periods are taken out of such a stretch until it is
little longer than a passage, which leaves every sequence that a passage
could match.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.llm.periodic_runs import find_runs
from sylva.llm.words import utf8_texts
from sylva.session import ship_package
from sylva.sources.tables import table_path

Q = 8
#: Allowed edits as a share of a passage's length.
EDIT_SHARE = 0.1
#: Bytes of passages searched for in one pass over the documents; longer benchmarks take several passes.
PASS_BYTES = 1 << 20
#: Shared q-grams counted at once; a text with more is first searched for stretches that repeat.
PAIRS = 1 << 20
#: Bytes searched for repetition at once.
SEGMENT = 1 << 20


def shorten(text: bytes, window: int) -> tuple[bytes, np.ndarray]:
    """``text`` without most of the periods of long repetitive stretches, and the cuts as rows of place and length.

    Every sequence of up to ``window`` bytes that occurs in ``text`` still
    occurs.  Places are those in the shortened text.
    """
    cuts = [np.empty((0, 2), dtype=np.int64)]
    for at in range(0, len(text), SEGMENT):
        start, length, period = find_runs(np.frombuffer(text[at : at + SEGMENT], np.uint8).astype(np.uint64), window).T
        spare = np.where(period <= window, (length - window - period) // period * period, 0)
        cuts.append(np.stack([start + at, spare], axis=1)[spare > 0])
    found = np.concatenate(cuts)
    kept, at = [], 0
    for start, length in found.tolist():
        kept.append(text[at:start])
        at = start + length
    found[:, 0] -= found[:, 1].cumsum() - found[:, 1]
    return b"".join([*kept, text[at:]]), found


class PassageIndex:
    """The q-grams of a set of passages, with the edit budget of each."""

    def __init__(self, passages: list[tuple[int, bytes]]):
        # a passage without a q-gram cannot be told from chance and is not searched for
        self.passages = [(i, text.lower()) for i, text in passages if len(text) >= Q]
        lengths = np.array([len(text) for _, text in self.passages], dtype=np.int64)
        self.edits = np.minimum(lengths * EDIT_SHARE, (lengths - Q) // Q).astype(np.int64)
        self.needed = lengths + 1 - Q - self.edits * Q
        self.width = int(self.edits.max(initial=0)) + 1
        grams = np.concatenate([np.zeros(0, np.uint64), *(self.grams(text) for _, text in self.passages)])
        owner = np.repeat(np.arange(len(lengths)), lengths - Q + 1)
        place = np.arange(len(grams)) - np.repeat((lengths - Q + 1).cumsum() - (lengths - Q + 1), lengths - Q + 1)
        order = np.argsort(grams, kind="stable")
        self.sorted, self.owner, self.place = grams[order], owner[order], place[order]
        self.shift = np.uint64(64 - max(16, int(len(grams) * 16).bit_length()))
        self.present = np.zeros(1 << (64 - int(self.shift)), dtype=bool)
        self.present[self.slot(grams)] = True

    @staticmethod
    def grams(text: bytes) -> np.ndarray:
        """Every run of ``Q`` bytes, read in place as one 64-bit number."""
        return np.ndarray((len(text) - Q + 1,), dtype="<u8", buffer=text, strides=(1,))

    def slot(self, grams: np.ndarray) -> np.ndarray:
        return (grams * np.uint64(0x9E3779B97F4A7C15)) >> self.shift

    def find(self, text: bytes) -> list[tuple[int, int, int]]:
        """(passage id, place in bytes, edits) of the best match of each passage found in ``text``."""
        if len(text) < Q or not self.passages:
            return []
        text = text.lower()
        shared = self._shared(text)
        if shared[2].sum() <= PAIRS:
            return self._match(text, *shared)
        # a match within its band of diagonals spans less than this
        window = max(len(passage) for _, passage in self.passages) + 6 * self.width
        text, cuts = shorten(text, window)
        found = self._match(text, *self._shared(text))
        return [(i, place + int(cuts[cuts[:, 0] < place, 1].sum()), edits) for i, place, edits in found]

    def _shared(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places in ``text`` of q-grams that passages have, with the first entry and the number of entries of each."""
        grams = self.grams(text)
        at = np.flatnonzero(self.present[self.slot(grams)])
        low, high = (np.searchsorted(self.sorted, grams[at], side) for side in ("left", "right"))
        return at, low, high - low

    def _count(self, at: np.ndarray, low: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bands of diagonals, each with its passage in one number, and the shared q-grams in each."""
        entries = np.arange(times.sum()) + np.repeat(low - times.cumsum() + times, times)
        owner, diagonal = self.owner[entries], np.repeat(at, times) - self.place[entries]
        band = diagonal // self.width
        # each band is two widths wide and starts where the one before is half over
        keys = np.concatenate([owner * (1 << 40) + band + (1 << 39), owner * (1 << 40) + band - 1 + (1 << 39)])
        return np.unique(keys, return_counts=True)

    def _match(self, text: bytes, at: np.ndarray, low: np.ndarray, times: np.ndarray) -> list[tuple[int, int, int]]:
        blocks = np.searchsorted(times.cumsum(), np.arange(PAIRS, times.sum(), PAIRS))
        counted = [self._count(*part) for part in zip(*(np.split(values, blocks) for values in (at, low, times)))]
        keys, counts = counted[0]
        if len(counted) > 1:
            keys, which = np.unique(np.concatenate([k for k, _ in counted]), return_inverse=True)
            counts = np.bincount(which, np.concatenate([c for _, c in counted]))
        best: dict[int, tuple[int, int]] = {}
        for key in keys[counts >= self.needed[keys >> 40]].tolist():
            which, start = key >> 40, ((key & (1 << 40) - 1) - (1 << 39)) * self.width
            match = self._align(text, which, start)
            if match and (which not in best or match < best[which]):
                best[which] = match
        return [(self.passages[which][0], place, edits) for which, (edits, place) in sorted(best.items())]

    def _align(self, text: bytes, which: int, start: int) -> tuple[int, int] | None:
        """(edits, place) of the passage aligned within the band of diagonals from ``start``, or None beyond its budget."""
        passage, budget = self.passages[which][1], int(self.edits[which])
        first, last = start - budget, start + 2 * self.width + budget
        exact = text.find(passage, max(0, first), max(0, last + len(passage)))
        if exact >= 0:
            return 0, exact
        room = np.full(last - first + 1 + len(passage), 256, dtype=np.int16)  # 256 matches no byte
        skipped = max(0, -first)  # diagonals on which the passage would start before the text
        piece = np.frombuffer(text[first + skipped : max(0, first + len(room))], dtype=np.uint8)
        room[skipped : skipped + len(piece)] = piece
        steps = np.arange(last - first + 1)
        cost = np.zeros(len(steps), dtype=np.int64)  # by diagonal; a match may start anywhere in the band
        for i, byte in enumerate(passage):
            matched = cost + (room[i : i + len(steps)] != byte)
            matched[:-1] = np.minimum(matched[:-1], cost[1:] + 1)
            cost = np.minimum.accumulate(matched - steps) + steps
            if cost.min() > budget:
                return None
        return int(cost.min()), max(0, first + int(cost.argmin()))


def find_passages(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document and benchmark item found in it: ids, place in code points and number of edits.

    Null and short texts hold nothing.  Items that are null or shorter than
    ``Q`` bytes are not searched for.  Items are searched for in groups of
    bounded size, one pass over the documents each.
    """
    ship_package(docs.sparkSession)
    items = benchmark.where("text is not null and item_id is not null").select(F.col("item_id").cast("long"), "text")
    total = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    passes = 1 + total // PASS_BYTES
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found = None
    for k in range(passes):
        group = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).orderBy("item_id", "text")
        index = PassageIndex([(row["item_id"], row["text"].encode()) for row in group.collect()])

        def search(batches: Iterable[pa.RecordBatch], index: PassageIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [
                    (doc, item, len(text[:place].decode(errors="ignore")), edits)
                    for doc, text in zip(batch.column("id").to_pylist(), utf8_texts(batch.column("text")))
                    for item, place, edits in index.find(text)
                ]
                columns = zip(*rows) if rows else [()] * 4
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["id", "item_id", "start", "edits"])

        part = texts.mapInArrow(search, "id long, item_id long, start long, edits long")
        found = part if found is None else found.unionByName(part)
    return found.withColumnRenamed("id", id_col)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the documents that hold a benchmark item, whole and with few edits, and where."""
    docs, benchmark = (spark.read.parquet(table_path(tables_dir, name)) for name in ("documents", "benchmark"))
    return find_passages(docs, benchmark)
