"""Near-duplicate documents by SimHash fingerprints, candidates pruned along a ring of segments.

A fingerprint takes a majority vote per bit over the hashes of all word
shingles of a text.  Fingerprints that differ in at most ``budget`` bits are
linked, and the groups are the connected components of the links.

The search follows the pigeonring principle.  Lay the 64 bits out as a ring
of ``SEGMENTS`` segments.  If two fingerprints differ in at most ``budget``
bits, then from some segment on every chain of k consecutive segments has at
most k * budget / SEGMENTS differing bits, rounded down.

1. The first segments of such a chain have no budget, so they are equal.
   They form a key, one per segment that a chain may start from, and only
   fingerprints that share a key go on.
2. Up to ``CROWD`` fingerprints with one key are paired.  A pair must keep
   the budget of every longer chain before all its bits are compared.
3. In larger groups every fingerprint instead looks for others by the values
   that lie half the budget away from both.  No more than a fixed number of
   fingerprints can be that close to one value, so a large family of copies
   costs a fixed number of rows per fingerprint, and no link is lost.

Equal fingerprints are one row throughout.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.llm.words import utf8_texts
from sylva.operators.components import connected_components
from sylva.session import materialise, ship_package
from sylva.sources.tables import table_path

SEED = 42
BITS = 64
#: Fingerprints link at this many differing bits or fewer.
BUDGET = 2
SEGMENTS = 5
#: Above this size a group costs less by neighbouring values than by pairs.
CROWD = 64
#: Shingles whose bits are counted at once.
BLOCK = 1 << 14


def fingerprint(text: bytes, size: int = 3) -> int:
    """Majority vote per bit over the hashes of all ``size``-word shingles; 0 for a wordless text.

    A-Z count as a-z.  A text of fewer words is one shingle.
    """
    joined = b" ".join(text.lower().split())
    if not joined:
        return 0
    gaps = np.flatnonzero(np.frombuffer(joined, dtype=np.uint8) == 32)
    size = min(size, len(gaps) + 1)
    starts = np.append(0, gaps + 1)[: len(gaps) + 2 - size].tolist()
    ends = np.append(gaps, len(joined))[size - 1 :].tolist()
    votes = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(starts), BLOCK):
        spans = zip(starts[at : at + BLOCK], ends[at : at + BLOCK])
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], dtype=">u8")
        votes += np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(starts)).tobytes(), "big", signed=True)


def _sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [fingerprint(text) for text in utf8_texts(batch.column("text"))]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.int64())], ["id", "print"])


def segment_masks() -> list[int]:
    """The bits of each segment, sizes as near equal as possible."""
    edges = [k * BITS // SEGMENTS for k in range(SEGMENTS + 1)]
    return [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]


def chain_masks(start: int, budget: int) -> list[tuple[int, int]]:
    """Bits and budget of the chains from one segment on, longest chain per budget only."""
    masks = segment_masks()
    longest: dict[int, int] = {}
    bits = 0
    for k in range(SEGMENTS):
        bits |= masks[(start + k) % SEGMENTS]
        longest[(k + 1) * budget // SEGMENTS] = bits
    return [(mask, allowed) for allowed, mask in longest.items()]


def _signed(mask: int) -> Column:
    return F.lit(mask - (1 << BITS) if mask >> (BITS - 1) else mask).cast("long")


def _links(prints: DataFrame, budget: int) -> DataFrame:
    """Pairs ``u``, ``v`` of distinct fingerprints that connect all those at ``budget`` or fewer differing bits."""
    chains = [chain_masks(start, budget) for start in range(SEGMENTS)]
    keys = F.array(*[F.col("print").bitwiseAND(_signed(chain[0][0])) for chain in chains])
    keyed = prints.select("print", F.posexplode(keys).alias("start", "key"))
    shared = keyed.groupBy("start", "key").agg(F.count("*").alias("size")).where("size > 1")
    keyed = materialise(keyed.join(shared, ["start", "key"]))

    few = keyed.where(F.col("size") <= CROWD)
    pairs = few.select("start", "key", F.col("print").alias("u")).join(few.select("start", "key", F.col("print").alias("v")), ["start", "key"])
    differing = F.col("u").bitwiseXOR(F.col("v"))
    kept = F.lit(False)
    for start, chain in enumerate(chains):
        within = F.lit(True)
        for mask, allowed in chain[1:]:
            within &= F.bit_count(differing.bitwiseAND(_signed(mask))) <= allowed
        kept |= (F.col("start") == start) & within
    near = pairs.where((F.col("u") < F.col("v")) & kept).select("u", "v")

    crowded = keyed.where(F.col("size") > CROWD).select("print").distinct()
    return near.unionByName(_links_by_neighbours(crowded))


def _links_by_neighbours(prints: DataFrame) -> DataFrame:
    """Links among fingerprints with a common value one bit or less away from each, so two bits or less from each other."""
    one_bit = F.expr(f"transform(sequence(0, {BITS - 1}), b -> print ^ shiftleft(1L, b))")
    around = prints.select("print", F.explode(F.concat(F.array("print"), one_bit)).alias("value"))
    # at most BITS + 1 fingerprints lie this close to a value
    met = around.groupBy("value").agg(F.collect_list("print").alias("near")).where(F.size("near") > 1)
    return met.select(F.array_min("near").alias("u"), F.explode("near").alias("v")).where("u != v").distinct()


def similar_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: id, ``fingerprint`` as 16 hexadecimal digits, and ``component_id``.

    ``component_id`` is the least id reachable over links between
    fingerprints of three-word shingles that differ in two bits or fewer.
    Ids are integers.  Null and wordless texts have fingerprint 0, which
    links like any other.  A row without an id belongs to the component of
    the others with a near fingerprint, null if none of them has an id.  Rows
    may repeat.  An empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    # a hot fingerprint is spread over the parts it was found in
    signed = materialise(texts.mapInArrow(_sign, "id long, print long").withColumn("part", F.spark_partition_id()))
    parts = signed.groupBy("print", "part").agg(F.min("id").alias("least"))
    prints = materialise(parts.groupBy("print").agg(F.min("least").alias("least")))

    components = connected_components(_links(prints, BUDGET), "u", "v").toDF("print", "component")
    placed = prints.join(components, "print", "left").withColumn("component", F.coalesce("component", "print"))
    named = placed.groupBy("component").agg(F.min("least").alias("component_id"))
    placed = parts.select("print", "part").join(placed.join(named, "component").select("print", "component_id"), "print")
    return signed.join(placed, ["print", "part"]).select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document and group those whose fingerprints differ in at most two bits."""
    return similar_fingerprints(spark.read.parquet(table_path(tables_dir, "documents")))
