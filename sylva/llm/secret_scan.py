"""Credentials in texts: keywords first, then patterns, then checksums.

One Aho-Corasick pass finds the keywords that start a credential.  A pattern
is tried only at those places, anchored there.  Formats that embed a checksum
(a CRC-32 in base 62 over the random part) are reported only if it is right.
Long runs of hexadecimal digits have no keyword and get a pattern of their own.
"""

from __future__ import annotations

import re
import zlib
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sylva.llm.spans import SPANS, Span, count_kind, join_spans, mask_spans
from sylva.session import ship_package
from sylva.sources.tables import table_path

KINDS = ["assign", "access", "hex", "checked", "private_key"]
BASE_KINDS = KINDS[:3]
#: Lower-cased keywords and the kind that each may start.
KEYWORDS = {
    "password": "assign", "passwd": "assign", "secret": "assign", "token": "assign", "api_key": "assign", "apikey": "assign",
    "akia": "access",
    "ghp_": "checked", "gho_": "checked", "ghu_": "checked", "ghs_": "checked", "ghr_": "checked", "npm_": "checked",
    "-----begin": "private_key",
}
PATTERNS = {
    "assign": re.compile(
        r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
    ),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "checked": re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])"),
    "private_key": re.compile(r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
}
KEY_LINE = re.compile(r"-----(BEGIN|END) [A-Z ]{0,40}PRIVATE KEY-----")
#: Body of a key without an END line: its encryption headers, then base64 with plain or escaped line breaks.
CUT_KEY = re.compile(r"(?:(?:\s|\\[nr])*(?:Proc-Type|DEK-Info):[^\n\\]*)*[A-Za-z0-9+/=\s\\]*")
HEX = re.compile(r"[0-9a-f]{24,}")
BASE_62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def token_checksum(random_part: str) -> str:
    """Six base-62 digits of the CRC-32 of a token's random part."""
    value, digits = zlib.crc32(random_part.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = BASE_62[digit] + digits
    return digits


ACCEPT = {
    "assign": lambda m: len(m[1]) >= 6,
    "access": lambda m: len(m[0]) >= 20,
    "checked": lambda m: token_checksum(m[1]) == m[2],
    "private_key": lambda m: True,
}


def key_end(text: str, start: int) -> int:
    """End of the private key whose BEGIN line ends at ``start``: its END line, whatever stands between."""
    line = KEY_LINE.search(text, start)
    return line.end() if line and line[1] == "END" else CUT_KEY.match(text, start).end()


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    keywords = ahocorasick.Automaton()
    for word, kind in KEYWORDS.items():
        keywords.add_word(word, (len(word), kind))
    keywords.make_automaton()
    return keywords


def find_secrets(text: str) -> list[Span]:
    """Spans (kind, start, end in code points) in order; spans of one kind never overlap, those of two kinds may.

    A match that fails its length or checksum test is dropped, and the search
    goes on behind it.
    """
    lowered = text.encode().lower().decode()  # A-Z only, so every place stays the same
    hits = sorted((end + 1 - length, kind) for end, (length, kind) in _automaton().iter(lowered))
    found = [("hex", m.start(), m.end()) for m in HEX.finditer(text)]
    free = dict.fromkeys(PATTERNS, 0)
    for start, kind in hits:
        if start >= free[kind] and (match := PATTERNS[kind].match(text, start)):
            free[kind] = key_end(text, match.end()) if kind == "private_key" else match.end()
            if ACCEPT[kind](match):
                found.append((kind, start, free[kind]))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


@F.pandas_udf(SPANS)
def secret_spans(texts: pd.Series) -> pd.Series:
    """All credentials of each text; a null text has none."""
    return texts.map(lambda text: find_secrets(text or ""))


@F.pandas_udf(T.StringType())
def mask_secrets(texts: pd.Series) -> pd.Series:
    """Texts with every credential replaced by its kind in brackets; null stays null."""
    return texts.map(lambda text: text and mask_spans(text, find_secrets(text)))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``found``, the array of secret spans, of every row."""
    ship_package(docs.sparkSession)
    return docs.select(F.col(id_col), secret_spans(F.col(text_col)).alias("found"))


def scan_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find passwords, access keys and other secrets in every document."""
    found = scan_secrets(spark.read.parquet(table_path(tables_dir, "documents")))
    base = F.filter("found", lambda s: s["kind"].isin(BASE_KINDS))
    counts = [count_kind(F.col("found"), k).alias(f"n_{k}") for k in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(join_spans(base), 256).alias("base_sha256"), join_spans(F.col("found")).alias("spans"))
