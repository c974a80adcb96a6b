"""Shuffled, evenly sized shards whose layout can be computed from a row's number.

Every row gets a global row number: its rank in the order of a hash of the
row, then id, size and checksum.  A Feistel network permutes the numbers
``0 .. n-1``; the permuted number modulo the shard count is the shard, the
quotient the slot in it.  The same rows always land in the same places,
whatever the files, partitions or executors, and shard sizes differ by at
most one row.

The network works on pairs from a grid ``a x b >= n``, so some grid points
can lie beyond the last row.  Cycle walking applies the network again until
the result is below ``n``.  The grid is chosen with the fewest points to
spare, which bounds the number of walking steps for certain: a walk cannot
visit more spare points than there are.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sylva.session import materialise
from sylva.sources.tables import table_path

SHARDS = 24
ROUNDS = 6
#: Row numbers are counted up within this many hash buckets; only their totals meet in one place.
BUCKETS = 4096
#: Identical rows are numbered in runs of at most this length, so that a much repeated row is spread over tasks.
RUN = 1 << 16


def permutation_grid(n: int) -> tuple[int, int]:
    """Sides ``(a, b)`` with ``a * b >= n``, near the square root, with the fewest grid points beyond ``n``."""
    root = max(1, math.isqrt(n))
    sides = range(max(1, root - min(root // 2, 20_000)), root + 2)
    best = min(sides, key=lambda b: (-(-n // b) * b - n, -b))
    return max(1, -(-n // best)), best


def permute(number: Column, n: int, seed: int = 0) -> Column:
    """The place of row ``number`` (0 to n-1) under the seeded permutation of ``0 .. n-1``."""
    a, b = permutation_grid(n)

    def half_round(state: Column, step: Column) -> Column:
        left, right = state["left"], state["right"]
        shifted_left = F.pmod(left + F.pmod(F.xxhash64(F.lit(seed), step, right), F.lit(a)), F.lit(a))
        shifted_right = F.pmod(right + F.pmod(F.xxhash64(F.lit(seed), step, left), F.lit(b)), F.lit(b))
        even = step % 2 == 0
        return F.struct(
            F.when(even, shifted_left).otherwise(left).cast("long").alias("left"),
            F.when(even, right).otherwise(shifted_right).cast("long").alias("right"),
        )

    def network(x: Column) -> Column:
        start = F.struct(F.floor(x / F.lit(b)).cast("long").alias("left"), F.pmod(x, F.lit(b)).cast("long").alias("right"))
        steps = F.array(*[F.lit(i) for i in range(2 * ROUNDS)])
        return F.aggregate(steps, start, half_round, lambda s: s["left"] * b + s["right"])

    def walk(x: Column, _: Column) -> Column:
        return F.when(x < n, x).otherwise(network(x))

    spare = a * b - n
    placed = network(number.cast("long"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(spare)), placed, walk) if spare else placed


def assign_shards(
    docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text", seed: int = 0
) -> DataFrame:
    """One row per row of ``docs``: its id, size, text checksum, shard and slot.

    ``size`` is the UTF-8 length of the text plus 8.  A null text counts as
    empty; null and repeated ids are numbered like any others, and identical
    rows take neighbouring row numbers.  An empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("crc")
    )
    # identical rows are interchangeable: counted first, numbered in bounded runs, spelled out last
    runs = (
        rows.groupBy("id", "size", "crc")
        .agg(F.count("*").alias("copies"))
        .withColumn("run", F.explode(F.sequence(F.lit(0), F.floor((F.col("copies") - 1) / RUN))))
        .withColumn("length", F.least(F.lit(RUN), F.col("copies") - F.col("run") * RUN))
        .withColumn("bucket", F.pmod(F.xxhash64("id", "size", "crc", "run"), F.lit(BUCKETS)))
    )
    runs = materialise(runs.select("id", "size", "crc", "run", "length", "bucket"))
    totals = runs.groupBy("bucket").agg(F.sum("length").alias("rows")).orderBy("bucket").collect()  # at most BUCKETS rows
    n = sum(t["rows"] for t in totals)
    offsets, before = [], 0
    for t in totals:
        offsets.append((t["bucket"], before))
        before += t["rows"]
    offsets = docs.sparkSession.createDataFrame(offsets, "bucket long, before long")
    order = Window.partitionBy("bucket").orderBy("id", "size", "crc", "run")
    first = F.sum("length").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("length")
    numbered = (
        runs.withColumn("first", first)
        .join(F.broadcast(offsets), "bucket")
        .withColumn("first", F.col("first") + F.col("before"))
        .select("id", "size", "crc", F.explode(F.sequence(F.col("first"), F.col("first") + F.col("length") - 1)).alias("number"))
    )
    placed = numbered.withColumn("place", permute(F.col("number"), max(n, 1), seed))
    return placed.select(
        F.col("id").alias(id_col),
        "size",
        F.col("crc").alias("text_crc32"),
        F.pmod("place", F.lit(shards)).cast("int").alias("shard"),
        F.floor(F.col("place") / F.lit(shards)).cast("long").alias("slot"),
    )


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal all documents into 24 shuffled shards whose row counts differ by at most one."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return assign_shards(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
