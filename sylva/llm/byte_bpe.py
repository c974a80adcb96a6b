"""Byte-level BPE through a sentencepiece model made from a table of ranks.

The rank table lists byte strings in the order in which they are merged.
Each byte is mapped to a printable character, each byte string becomes a
piece with minus its rank as score, and the pieces are serialised as a
sentencepiece BPE model without any normalisation.  A piece's id is its rank.
Texts are cut into pre-tokens first; each pre-token is encoded by itself.
Decoding maps the pieces' characters back to bytes.
"""

from __future__ import annotations

import base64
import os
import re
import struct
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.session import ship_package
from sylva.sources.tables import table_path

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: How texts are cut into pre-tokens.  White space is the Unicode property.
PRE_TOKENS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: The same for Latin texts, with the classes spelled out for the standard library's matcher, which is far faster.
LETTERS = r"A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\u024f"
NUMBERS = r"0-9\xb2\xb3\xb9\xbc-\xbe"
SPACES = r"\t-\r \x85\xa0\u2000-\u200a\u2028\u2029\u202f\u205f"
LATIN_PRE_TOKENS = re.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{LETTERS}]+| ?[{NUMBERS}]+| ?[^{SPACES}{LETTERS}{NUMBERS}]+"
    rf"|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+"
)
NOT_LATIN = re.compile(r"[^\x00-\u024f\u2000-\u206f]")
#: Encoded pre-tokens are remembered up to about this many bytes per task, each with ``OVERHEAD`` for its objects.
REMEMBERED = 48 << 20
OVERHEAD = 200
GROUP = 1 << 16

#: Printable Latin-1 characters stand for their own byte, the other bytes follow from U+0100 on.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_REST = [b for b in range(256) if b not in _PRINTABLE]
_CHARACTER = {b: chr(b) for b in _PRINTABLE} | {b: chr(0x100 + i) for i, b in enumerate(_REST)}
_BYTE = {character: b for b, character in _CHARACTER.items()}


def _mapped(raw: bytes) -> str:
    return raw.decode("latin-1").translate(_CHARACTER)


def _varint(value: int) -> bytes:
    out = bytearray()
    while value > 0x7F:
        out.append(value & 0x7F | 0x80)
        value >>= 7
    return bytes([*out, value])


def _field(number: int, value: bytes | int | float) -> bytes:
    """One protocol buffer field: length-delimited, varint or 32-bit float."""
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return _varint(number << 3) + _varint(value)
    return _varint(number << 3 | 2) + _varint(len(value)) + value


def read_ranks(path: str) -> list[bytes]:
    """Byte strings in rank order from lines of base64 text and rank."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(text) for text, rank in map(bytes.split, lines)}
    return [ranks[i] for i in range(len(ranks))]


def build_model(ranks: list[bytes]) -> bytes:
    """The serialised sentencepiece model; field numbers are those of its public schema.

    The unknown piece that sentencepiece asks for comes last and is never
    produced, because every single byte has a rank.
    """
    pieces = [_field(1, _mapped(raw).encode()) + _field(2, float(-rank)) for rank, raw in enumerate(ranks)]
    pieces.append(_field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2))
    trainer = _field(3, 2) + _field(4, len(pieces)) + _field(40, len(ranks))  # model type BPE, size, unknown id
    normaliser = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)  # no prefix, white space as it is
    return b"".join(_field(1, piece) for piece in pieces) + _field(2, trainer) + _field(3, normaliser)


class Tokenizer:
    """Encodes texts to token ids, packed as little-endian unsigned 32-bit integers, and back to bytes."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.pieces = [self.processor.id_to_piece(i) for i in range(self.processor.get_piece_size() - 1)]
        raw = [bytes(map(_BYTE.__getitem__, piece)) for piece in self.pieces]
        self.lengths = np.array([len(r) for r in raw])
        self.starts = self.lengths.cumsum() - self.lengths
        self.bytes = np.frombuffer(b"".join(raw), dtype=np.uint8)
        # a pre-token that is itself a piece is that piece, whatever the merges would give
        self.whole = {piece: i for i, piece in enumerate(self.pieces)}
        self.packed: dict[str, bytes] = {}
        self.remembered = 0

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Packed ids of each text.  New pre-tokens are encoded together for about ``GROUP`` characters of text."""
        group, size = [], 0
        for text in texts:
            group.append((PRE_TOKENS if NOT_LATIN.search(text) else LATIN_PRE_TOKENS).findall(text))
            size += len(text)
            if size > GROUP:
                yield from self._pack(group)
                group, size = [], 0
        yield from self._pack(group)

    def _pack(self, group: list[list[str]]) -> list[bytes]:
        if self.remembered > REMEMBERED:
            self.packed, self.remembered = {}, 0
        new = list(set().union(*group).difference(self.packed))
        mapped = [_mapped(part.encode()) for part in new]
        for part, piece, ids in zip(new, mapped, self.processor.encode(mapped, num_threads=1)):
            ids = [self.whole[piece]] if piece in self.whole else ids
            self.packed[part] = struct.pack(f"<{len(ids)}I", *ids)
            self.remembered += OVERHEAD + len(piece) + 4 * len(ids)
        return [b"".join(map(self.packed.__getitem__, parts)) for parts in group]

    def decode(self, ids: bytes) -> bytes:
        pieces = np.frombuffer(ids, dtype="<u4")
        lengths = self.lengths[pieces]
        ends = lengths.cumsum()
        # where each output byte stands among the pieces' bytes
        places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.starts[pieces] - ends + lengths, lengths)
        return self.bytes[places].tobytes()


@lru_cache(maxsize=1)
def _tokenizer(model: bytes) -> Tokenizer:
    """One tokenizer per worker process."""
    return Tokenizer(model)


def tokenize(docs: DataFrame, tokenizer_dir: str | None = None, text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``token_ids`` (packed) and ``decoded``, the bytes that those ids give back.

    Columns of ``docs`` with these names are replaced.  A null text counts as
    empty and has no tokens.  ``tokenizer_dir`` holds the rank table and
    defaults to the environment's TOKENIZER_DIR; it is read on the driver
    only.
    """
    ship_package(docs.sparkSession)
    model = build_model(read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)))

    # one function for both ways, so that a task keeps a single tokenizer
    @F.arrow_udf("ids binary, back binary")
    def convert(texts: pa.Array) -> pa.Array:
        tokenizer = _tokenizer(model)
        ids = pa.array(tokenizer.encode(text.as_py() or "" for text in texts), pa.binary())
        back = pa.array((tokenizer.decode(packed.as_py()) for packed in ids), pa.binary())
        return pa.StructArray.from_arrays([ids, back], ["ids", "back"])

    both = f"tokens-{uuid.uuid4().hex}"
    # Spark repeats a deterministic function for every use of its result
    converted = docs.withColumn(both, convert.asNondeterministic()(F.col(text_col)))
    return converted.withColumns({"token_ids": F.col(f"`{both}`.ids"), "decoded": F.col(f"`{both}`.back")}).drop(both)


def tokenize_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document with the byte-level vocabulary, decode it again, and report counts and digests of both."""
    docs = tokenize(spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text"))
    return docs.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
