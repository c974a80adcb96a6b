"""Log-probabilities of texts under a hashed maximum-entropy language model.

A token's probability is that of its class given the two tokens before it,
times that of its group within the class given the same tokens, times its
smoothed share of the group.  Classes come from a word's last byte and hash,
groups from its hash.  Both choices are softmaxes over hashed features: the
token before (a bigram), the one before that (a skip) and both together; for
the group, each feature is joined with the class.  The number of weight rows
grows with the training text.  Every task runs gradient steps over its own
documents; the tasks' weights are then averaged, each feature by how often a
task has seen it.  Token counts cover all training documents.  Counts of the
most frequent tokens travel with the scoring tasks, those of all other tokens
are joined.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.llm.words import hash_words, mix, utf8_texts
from sylva.session import materialise, ship_package
from sylva.sources.tables import table_path

#: Options of each of the two choices: classes, and groups within a class.
WAYS = 16
GROUPS = WAYS * WAYS
#: Weight rows: four times the square root of the training bytes as a power of two, within these bounds (16 MB of weights at most).
LEAST_SLOTS, MOST_SLOTS = 1 << 12, 1 << 18
END = np.uint64(1)
SMOOTHING = 0.1
#: Largest number of tokens whose counts are sent to every scoring task.
FREQUENT = 1 << 16
BATCH_TOKENS = 1 << 14
STEP = 0.3
#: Feature rows of the weights that travel together.
BLOCK = 256

LEARNED = "key long, word_group int, n long, weights binary"
SCORED = "id long, held_out boolean, n_tokens long, known long, log_counts double, log_groups double, log_sizes double, rest array<long>"


def tokens(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and group of every word and of the end token, which has the last group to itself."""
    words, endings = hash_words(text)
    classes = mix(endings.astype(np.uint64) * np.uint64(4) + (words >> np.uint64(62))) % np.uint64(WAYS)
    groups = np.minimum(classes * np.uint64(WAYS) + (words >> np.uint64(32)) % np.uint64(WAYS), np.uint64(GROUPS - 2))
    return np.append(words, END), np.append(groups, np.uint64(GROUPS - 1)).astype(np.int64)


def contexts(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The token before every token and the one before that, 0 ahead of the text."""
    before = np.concatenate([np.zeros(2, np.uint64), words])
    return before[1:-1], before[:-2]


def choices(one: np.ndarray, two: np.ndarray, groups: np.ndarray, slots: int) -> tuple[np.ndarray, np.ndarray]:
    """Weight rows (choices x 4) and outcome of the class choices of all tokens, followed by their group choices.

    The first row is the bias: row 0 for classes, one of the next ``WAYS`` for the groups of a class.
    """
    context = np.stack([mix(one + np.uint64(11)), mix(two + np.uint64(23)), mix(mix(one) + two)], axis=1)
    classes, within = np.divmod(groups, WAYS)
    biases = WAYS + 1
    n = len(groups)
    rows = np.empty((2 * n, 4), dtype=np.int64)
    rows[:n, 0], rows[n:, 0] = 0, classes + 1
    rows[:n, 1:] = context % np.uint64(slots - biases) + np.uint64(biases)
    rows[n:, 1:] = mix(context + classes[:, None].astype(np.uint64) + np.uint64(1)) % np.uint64(slots - biases) + np.uint64(biases)
    return rows, np.concatenate([classes, within])


def shares(weights: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Logits of all options of every choice, less the largest; their exponentials; and the sums of these."""
    logits = weights.take(rows[:, 0], axis=0)
    for feature in range(1, rows.shape[1]):
        logits += weights.take(rows[:, feature], axis=0)
    logits -= logits.max(axis=1, keepdims=True)
    odds = np.exp(logits)
    return logits, odds, odds @ np.ones(WAYS, dtype=odds.dtype)


def log_probabilities(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Natural log-probability of every option of every choice."""
    logits, _, sums = shares(weights, rows)
    return logits - np.log(sums)[:, None]


def log_likelihood(weights: np.ndarray, rows: np.ndarray, outcomes: np.ndarray) -> float:
    """Natural log-probability of all outcomes together."""
    logits, _, sums = shares(weights, rows)
    return (logits[np.arange(len(outcomes)), outcomes] - np.log(sums)).sum(dtype=np.float64)


def _sorting(rows: np.ndarray) -> np.ndarray:
    """Order that sorts row numbers, by 16 bits at a time, which numpy sorts fastest."""
    order = np.argsort(rows.astype(np.uint16), kind="stable")
    high = rows >> 16
    return order[np.argsort(high[order].astype(np.uint16), kind="stable")] if high.any() else order


class Trainer:
    """Adaptive gradient steps on the weights of both choices."""

    def __init__(self, slots: int):
        self.weights = np.zeros((slots, WAYS), dtype=np.float32)
        self.squares = np.full((slots, WAYS), 1e-2, dtype=np.float32)
        self.seen = np.zeros(slots, dtype=np.float32)

    def step(self, one: np.ndarray, two: np.ndarray, groups: np.ndarray) -> None:
        rows, outcomes = choices(one, two, groups, len(self.weights))
        _, gradient, sums = shares(self.weights, rows)
        gradient /= sums[:, None]
        gradient[np.arange(len(outcomes)), outcomes] -= 1
        # few biases have many choices each: one product adds them up
        with_bias = (rows[:, 0] == np.arange(WAYS + 1)[:, None]).astype(gradient.dtype)
        n_with_bias = with_bias.sum(axis=1)
        biases = np.flatnonzero(n_with_bias)
        self._move(biases, (with_bias @ gradient)[biases], n_with_bias[biases])
        flat = rows[:, 1:].T.ravel()
        order = _sorting(flat)
        ordered = flat[order]
        starts = np.append(0, np.flatnonzero(ordered[1:] != ordered[:-1]) + 1)
        sums = np.add.reduceat(gradient.take(order % len(outcomes), axis=0), starts)
        self._move(ordered[starts], sums, np.diff(starts, append=len(ordered)))

    def _move(self, touched: np.ndarray, sums: np.ndarray, seen: np.ndarray) -> None:
        """One step on the rows ``touched``, given the sums of their gradients and how many choices had them."""
        squares = self.squares.take(touched, axis=0)
        squares += sums * sums
        self.squares[touched] = squares
        sums *= STEP
        sums /= np.sqrt(squares, out=squares)
        self.weights[touched] -= sums
        self.seen[touched] += seen


def _merged(parts: list[tuple]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    keys, groups, counts = (np.concatenate(x) for x in zip(*parts))
    keys, first, which = np.unique(keys, return_index=True, return_inverse=True)
    return keys, groups[first], np.bincount(which, weights=counts).astype(np.int64)


def _learn(batches: Iterable[pa.RecordBatch], slots: int) -> Iterator[pa.RecordBatch]:
    """Token counts of a task's documents, and its weights as blocks of rows (group -1)."""
    trainer, parts, size, waiting, n_waiting = Trainer(slots), [], 0, [], 0
    names = [column.split()[0] for column in LEARNED.split(", ")]

    def counts(merged: tuple) -> pa.RecordBatch:
        keys, groups, n = merged
        arrays = [pa.array(keys.view(np.int64)), pa.array(groups.astype(np.int32)), pa.array(n), pa.nulls(len(keys), pa.binary())]
        return pa.RecordBatch.from_arrays(arrays, names)

    def train() -> None:
        one, two, groups = (np.concatenate(x) for x in zip(*waiting))
        for at in range(0, len(groups), BATCH_TOKENS):
            part = slice(at, at + BATCH_TOKENS)
            trainer.step(one[part], two[part], groups[part])

    for batch in batches:
        for text in utf8_texts(batch.column("text")):
            words, groups = tokens(text)
            waiting.append((*contexts(words), groups))
            parts.append((words, groups, np.ones(len(words))))
            n_waiting, size = n_waiting + len(words), size + len(words)
            if n_waiting >= BATCH_TOKENS:
                train()
                waiting, n_waiting = [], 0
            if size > 1 << 20:
                parts = [_merged(parts)]
                size = len(parts[0][0])
                if size > 1 << 19:
                    yield counts(parts[0])
                    parts, size = [], 0
    if waiting:
        train()
    if parts:
        yield counts(_merged(parts))
    for at in range(0, slots, BLOCK):
        seen = trainer.seen[at : at + BLOCK]
        if seen.any():
            block = trainer.weights[at : at + BLOCK].astype("<f2").tobytes() + seen.astype("<f4").tobytes()
            arrays = [pa.array([at // BLOCK]), pa.array([-1], pa.int32()), pa.array([0]), pa.array([block], pa.binary())]
            yield pa.RecordBatch.from_arrays(arrays, names)


def _add_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the weight blocks that arrive, each row times how often it was seen, one running sum per block."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for key, block in zip(batch.column("key").to_pylist(), batch.column("weights")):
            weights = np.frombuffer(block.as_buffer(), "<f2", BLOCK * WAYS).reshape(BLOCK, WAYS)
            seen = np.frombuffer(block.as_buffer(), "<f4", offset=weights.nbytes)[:, None].astype(np.float64)
            sums[key] = sums.get(key, 0) + np.hstack([weights * seen, seen])
    arrays = [pa.array(list(sums), pa.int64()), pa.array([s.tobytes() for s in sums.values()], pa.binary())]
    yield pa.RecordBatch.from_arrays(arrays, ["key", "sums"])


def _score(
    batches: Iterable[pa.RecordBatch], weights: np.ndarray, frequent: np.ndarray, log_counts: np.ndarray, log_sizes: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in utf8_texts(batch.column("text")):
            words, groups = tokens(text)
            chosen = 0.0
            one, two = contexts(words)
            for at in range(0, len(words), BATCH_TOKENS):
                part = slice(at, at + BATCH_TOKENS)
                wanted, outcomes = choices(one[part], two[part], groups[part], len(weights))
                chosen += log_likelihood(weights, wanted, outcomes)
            place = np.minimum(np.searchsorted(frequent, words), max(len(frequent) - 1, 0))
            common = frequent[place] == words if len(frequent) else np.zeros(len(words), dtype=bool)
            rows.append(
                (len(words), int(common.sum()), log_counts[place[common]].sum(), chosen / np.log(10), log_sizes[groups].sum(), words[~common].view(np.int64))
            )
        columns = list(zip(*rows)) if rows else [()] * 6
        kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64(), pa.list_(pa.int64())]
        arrays = [batch.column("id"), batch.column("held_out"), *(pa.array(c, k) for c, k in zip(columns, kinds))]
        yield pa.RecordBatch.from_arrays(arrays, [column.split()[0] for column in SCORED.split(", ")])


def _frequent(counts: DataFrame) -> DataFrame:
    """The most frequent tokens, at most ``FREQUENT``: all above a count that a histogram of a few hundred levels gives."""
    level = F.floor(F.log2("n") * 8)
    least, total = None, 0
    for row in sorted(counts.groupBy(level.alias("level")).agg(F.count("*").alias("tokens")).collect(), reverse=True):
        total += row["tokens"]
        if total > FREQUENT:
            break
        least = row["level"]
    return counts.where(level >= least if least is not None else F.lit(False)).select("key", "n")


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Learn from the training documents and score every document.

    A document is held out if the CRC-32 of its id, as text, is divisible by
    10 (a null id counts as empty text and is held out).  Returns per row:
    the id, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (those
    seen in training), ``train_tokens``, ``base_score`` (log10 probability
    under smoothed token counts alone) and ``score`` (under the model).
    Null texts hold the end token only.  Without training documents all
    tokens are unknown and all groups equally likely.
    """
    ship_package(docs.sparkSession)
    name = F.coalesce(F.col(id_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), (F.crc32(name) % 10 == 0).alias("held_out"), F.col(text_col).alias("text"))
    training = rows.where("not held_out").select("text")
    size = training.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slots = min(max(4 << round(size**0.5).bit_length(), LEAST_SLOTS), MOST_SLOTS)
    learned = materialise(training.mapInArrow(partial(_learn, slots=slots), LEARNED))

    blocks = learned.where("word_group < 0").select("key", "weights").repartition("key").mapInArrow(_add_blocks, "key long, sums binary")
    weights = np.zeros((slots, WAYS), dtype=np.float32)
    for block in blocks.toLocalIterator():  # slots / BLOCK rows
        sums = np.frombuffer(block["sums"]).reshape(-1, WAYS + 1)
        weights[block["key"] * BLOCK :][: len(sums)] = sums[:, :-1] / np.maximum(sums[:, -1:], 1)

    counts = materialise(learned.where("word_group >= 0").groupBy("key").agg(F.sum("n").alias("n"), F.first("word_group").alias("word_group")))
    sizes = np.zeros((GROUPS, 2))
    for row in counts.groupBy("word_group").agg(F.sum("n").alias("tokens"), F.count("*").alias("words")).collect():  # one row per group
        sizes[row["word_group"]] = row["tokens"], row["words"]
    train_tokens, vocabulary = sizes.sum(axis=0)
    top = _frequent(counts).toPandas()
    keys = top["key"].to_numpy(dtype=np.int64).view(np.uint64)
    order = np.argsort(keys)
    scored = rows.mapInArrow(
        partial(
            _score,
            weights=weights,
            frequent=keys[order],
            log_counts=np.log10(top["n"].to_numpy(dtype=float)[order] + SMOOTHING),
            log_sizes=np.log10(sizes[:, 0] + SMOOTHING * (sizes[:, 1] + 1)),
        ),
        SCORED,
    )
    scored = materialise(scored.withColumn("row", F.monotonically_increasing_id()))
    rest = scored.select("row", F.explode("rest").alias("key")).join(counts.select("key", "n"), "key", "left")
    rest = rest.groupBy("row").agg(
        F.count("n").alias("rest_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("rest_logs")
    )
    log_counts = F.col("log_counts") + F.coalesce("rest_logs", F.lit(0.0))
    total = float(np.log10(train_tokens + SMOOTHING * (vocabulary + 1)))
    return scored.drop("rest").join(rest, "row", "left").select(
        F.col("id").alias(id_col),
        "held_out",
        "n_tokens",
        (F.col("known") + F.coalesce("rest_known", F.lit(0))).alias("n_known"),
        F.lit(int(train_tokens)).cast("long").alias("train_tokens"),
        (log_counts - F.col("n_tokens") * total).alias("base_score"),
        (log_counts - F.col("log_sizes") + F.col("log_groups")).alias("score"),
    )


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document under a language model trained on nine tenths of them."""
    return score_texts(spark.read.parquet(table_path(tables_dir, "documents")))
