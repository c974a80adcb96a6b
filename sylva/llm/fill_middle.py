"""Fill-in-the-middle training texts, made by rearranging pieces of a text that is never copied.

A document is a piece table: descriptors ``(buffer, start, end)`` over two
buffers that never change, its own bytes and the marker strings.  Cutting
splits a descriptor, an arrangement permutes descriptors, and the inverse
permutation restores their order.  Digests are taken by streaming the
described bytes, so only the output text itself is ever put together.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.llm.words import utf8_texts
from sylva.session import ship_package
from sylva.sources.tables import table_path

#: Markers before the prefix, the suffix and the middle, in one buffer.
MARKERS = b"<P><S><M>"
MARKER_AT = (0, 3, 6)
#: The pieces in source order are the three markers, then prefix, middle and suffix.
ORDERS = {"psm": (0, 3, 1, 5, 2, 4), "spm": (1, 5, 0, 3, 2, 4)}

_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True

RESULT = "n_units long, form string, prefix_chars long, middle_chars long, output string, output_sha256 string, restored_sha256 string"


class Piece(NamedTuple):
    buffer: memoryview
    start: int
    end: int

    @property
    def content(self) -> memoryview:
        return self.buffer[self.start : self.end]


def cut(piece: Piece, *offsets: int) -> list[Piece]:
    """Split a descriptor at ascending offsets of its buffer."""
    edges = [piece.start, *offsets, piece.end]
    return [Piece(piece.buffer, a, b) for a, b in zip(edges, edges[1:])]


def permute(pieces: list[Piece], order: tuple[int, ...]) -> list[Piece]:
    return [pieces[k] for k in order]


def invert(order: tuple[int, ...]) -> tuple[int, ...]:
    """The permutation that undoes ``order``."""
    return tuple(sorted(range(len(order)), key=order.__getitem__))


def digest(pieces: list[Piece]) -> str:
    """SHA-256 of the described bytes."""
    state = hashlib.sha256()
    for piece in pieces:
        state.update(piece.content)
    return state.hexdigest()


def restore(output: bytes, form: str) -> list[Piece]:
    """The source text of a rearranged one, as descriptors over ``output``."""
    whole = Piece(memoryview(output), 0, len(output))
    if form == "plain":
        return [whole]
    order = ORDERS[form]
    offsets, at = [], 0
    for k in order[::2]:  # markers and contents take turns
        at = output.index(MARKERS[MARKER_AT[k] : MARKER_AT[k] + 3], at)
        offsets += [at, at + 3]
    return permute(cut(whole, *offsets)[1:], invert(order))[3:]


def rearrange(text: bytes, key: str, percent: int, suffix_first_percent: int) -> tuple[int, str, int | None, int | None, bytes, str, str]:
    """One row of ``RESULT`` for a text, with the output as bytes."""
    data = np.frombuffer(text, dtype=np.uint8)
    letter = _LETTER[data]
    begins = (data & 0xC0) != 0x80
    unit = begins.copy()
    unit[1:] &= ~(letter[1:] & letter[:-1])
    n = int(np.count_nonzero(unit))
    seed = hashlib.sha256(key.encode()).hexdigest()
    first, second, use, side = (int(seed[k : k + 8], 16) for k in range(0, 32, 8))
    if not text or use % 100 >= percent or any(MARKERS[k : k + 3] in text for k in MARKER_AT):
        same = hashlib.sha256(text).hexdigest()
        return n, "plain", None, None, text, same, same
    edges = np.append(np.flatnonzero(unit), len(text))
    low, high = (int(edges[k]) for k in sorted((first % (n + 1), second % (n + 1))))
    form = "spm" if side % 100 < suffix_first_percent else "psm"
    markers = cut(Piece(memoryview(MARKERS), 0, len(MARKERS)), *MARKER_AT[1:])
    pieces = permute(markers + cut(Piece(memoryview(text), 0, len(text)), low, high), ORDERS[form])
    output = b"".join(piece.content for piece in pieces)
    chars = [int(np.count_nonzero(begins[a:b])) for a, b in ((0, low), (low, high))]
    return n, form, *chars, output, digest(pieces), digest(restore(output, form))


def fill_in_middle(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1, percent: int = 90, suffix_first_percent: int = 20
) -> DataFrame:
    """``docs`` with a struct column ``rearranged``, the text in fill-in-the-middle form; a column of that name is replaced.

    A text is cut between units, which are runs of the letters A-Z and a-z or
    any other single character.  Cuts and form follow from ``seed`` and the
    id alone.  ``percent`` of the texts are rearranged, and of these
    ``suffix_first_percent`` have their suffix first (``spm``), the others
    their prefix (``psm``); the middle comes last.  The rest stay ``plain``,
    and so do empty texts and those that hold a marker already.
    ``restored_sha256`` is the digest of the text as recovered from the
    output.  A null text counts as empty.  Rows without an id share the cuts
    of an empty id, and repeated ids theirs.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf(RESULT)
    def convert(ids: pa.Array, texts: pa.Array) -> pa.Array:
        rows = [
            rearrange(text, f"{seed}:{'' if i is None else i}", percent, suffix_first_percent)
            for i, text in zip(ids.to_pylist(), utf8_texts(texts))
        ]
        names = [field.split()[0] for field in RESULT.split(", ")]
        columns = list(zip(*rows)) or [()] * len(names)
        kinds = [pa.int64() if field.endswith("long") else pa.string() for field in RESULT.split(", ")]
        return pa.StructArray.from_arrays([pa.array(column, kind) for column, kind in zip(columns, kinds)], names)

    # Spark repeats a deterministic function for every use of its result
    return docs.withColumn("rearranged", convert.asNondeterministic()(F.col(id_col).cast("long"), F.col(text_col)))


def fill_in_middle_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Put nine in ten documents into fill-in-the-middle form and report cuts and digests of output and recovered text."""
    docs = fill_in_middle(spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text"))
    return docs.select(
        "doc_id", F.col("rearranged.n_units").alias("n"), "rearranged.form", "rearranged.prefix_chars",
        "rearranged.middle_chars", "rearranged.output_sha256", "rearranged.restored_sha256",
    )
