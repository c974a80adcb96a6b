"""Chat transcripts as marked-up training text that parses back to the same turns.

Each turn is written as ``<|im_start|>role``, a line feed, the text,
``<|im_end|>`` and a line feed.  Every rendered turn is parsed again.  If the
parser does not give back the same role and text, because they hold control
strings, one backslash is put into each marker-like ``<|`` and the turn is
rendered again; the parser takes one backslash out.  A transcript is written
in segments of whole turns of bounded size, so that one very long
conversation never has to fit in memory.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylva.session import ship_package

START, END = "<|im_start|>", "<|im_end|>\n"
TRAINED_ROLE = "assistant"
SEGMENT_CHARS = 1 << 20

SEGMENTS = {"conv_id": "long", "segment": "long", "text": "string", "loss_spans": "array<struct<start: long, end: long>>"}
DIGESTS = {"conv_id": "long", "n_turns": "long", "turns_sha256": "string", "loss_chars": "long", "loss_sha256": "string", "formatted_chars": "long"}


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def parse(rendered: str) -> list[tuple[str, str, int, int]]:
    """Role, text and span of the written text of every turn; text outside the grammar is an error."""
    turns, at = [], 0
    while at < len(rendered):
        head, line, end = at + len(START), rendered.find("\n", at), rendered.find(END.rstrip("\n"), at)
        closed = rendered.startswith(START, at) and head <= line < end and rendered.startswith(END, end)
        if not closed or rendered.find(START, head, end) >= 0:
            raise ValueError(f"no turn at character {at}")
        role, text = rendered[head:line], rendered[line + 1 : end]
        turns.append((unescape(role).replace("\\n", "\n").replace("\\s", "\\"), unescape(text), line + 1, end))
        at = end + len(END)
    return turns


def _recovers(rendered: str, role: str, text: str) -> bool:
    try:
        return [turn[:2] for turn in parse(rendered)] == [(role, text)]
    except ValueError:
        return False


def render(role: str, text: str) -> str:
    """One turn as marked-up text, escaped where it would not parse back to the same role and text."""
    name, said = role, text
    for escapes in (lambda: (role, escape(text)), lambda: (escape(role.replace("\\", "\\s").replace("\n", "\\n")), escape(text))):
        rendered = f"{START}{name}\n{said}{END}"
        if _recovers(rendered, role, text):
            return rendered
        name, said = escapes()
    return f"{START}{name}\n{said}{END}"


def _schema(columns: dict[str, str]) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in columns.items())


def _in_frames(rows: Iterable[tuple], columns: Iterable[str]) -> Iterator[pd.DataFrame]:
    """Rows in frames of bounded text size; a frame for each conversation would cost more than its content."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(value) for value in row if isinstance(value, str))
        if size > SEGMENT_CHARS:
            yield pd.DataFrame(held, columns=list(columns))
            held, size = [], 0
    if held:
        yield pd.DataFrame(held, columns=list(columns))


def _segments(frames: Iterable[pd.DataFrame]) -> Iterator[tuple]:
    """Segments of conversations whose turns arrive in order, conversation after conversation."""
    conv, number, pieces, spans, size = None, 0, [], [], 0
    for frame in frames:
        for next_conv, role, text in zip(frame["conv_id"], frame["role"], frame["text"]):
            if pieces and (next_conv != conv or size > SEGMENT_CHARS):
                yield conv, number, "".join(pieces), spans
                number, pieces, spans, size = (number + 1 if next_conv == conv else 0), [], [], 0
            conv, turn = next_conv, render(role, text)
            if role == TRAINED_ROLE:
                *_, start, end = parse(turn)[0]
                spans.append({"start": size + start, "end": size + end})
            pieces.append(turn)
            size += len(turn)
    if pieces:
        yield conv, number, "".join(pieces), spans


def format_chats(turns: DataFrame) -> DataFrame:
    """Marked-up segments of every conversation, in order, with the spans of assistant text that carry loss.

    ``turns`` has conv_id, turn, role and text.  Turns are ordered by
    ``turn`` (null first), then role and text; repeated rows are repeated
    turns.  A null role or text counts as empty, a null conv_id as -2^63.
    Segments of a conversation stay together in one partition, in order.
    """
    ship_package(turns.sparkSession)
    rows = turns.select(
        F.coalesce(F.col("conv_id").cast("long"), F.lit(-(2**63))).alias("conv_id"),
        "turn",
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")],
    )
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.drop("turn").mapInPandas(lambda frames: _in_frames(_segments(frames), SEGMENTS), _schema(SEGMENTS))


def _digests(frames: Iterable[pd.DataFrame]) -> Iterator[tuple]:
    rows = (row for frame in frames for row in zip(frame["conv_id"], frame["text"], frame["loss_spans"]))
    for conv, segments in groupby(rows, key=lambda row: row[0]):
        turns, loss, n_turns, loss_chars, chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
        for _, text, spans in segments:
            for role, said, *_ in parse(text):
                turns.update(f"{role}\n{said}\n".encode())
                n_turns += 1
            for span in spans:
                said = unescape(text[span["start"] : span["end"]])
                loss.update(said.encode())
                loss_chars += len(said)
            chars += len(text)
        yield conv, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars


def digest_chats(segments: DataFrame) -> DataFrame:
    """Read the segments of ``format_chats`` back: turns, loss-carrying text and their digests per conversation."""
    return segments.mapInPandas(lambda frames: _in_frames(_digests(frames), DIGESTS), _schema(DIGESTS))
