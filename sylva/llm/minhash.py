"""Near-duplicate documents by min-max hashing of word shingles.

1. Every text becomes the set of hashes of its word shingles.  Each of a
   number of permutations (odd multipliers modulo 2^64) is evaluated once
   per shingle and gives two signature values, the least and the greatest,
   so a signature costs half the evaluations of plain MinHash.
2. One byte of each value is kept; ``ROWS`` bytes form a 64-bit band.  Two
   sets share a band with a probability of about similarity^ROWS.  The
   number of bands follows from the threshold, so that a pair at the
   threshold shares none with a probability below ``MISS``.
3. Documents with equal shingle sets are one node from here on.
4. Each node is compared on full sets with one other node that shares a band
   with it: the one with the most company.  This links a family of copies
   without comparing all its members with each other.
5. Nodes that did not match their centre are compared with all others of
   the same centre, and in every bucket that still holds nodes of more than
   one group, those outside its main group are compared with the others.
   Both happen in blocks of bounded size: signatures first, then full sets.
   No pair that could join two groups is left out.
6. Linked nodes form connected components.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.llm.words import hash_words, mix, seeds, utf8_texts
from sylva.operators.components import connected_components
from sylva.session import materialise, ship_package
from sylva.sources.tables import table_path

ROWS = 8
#: Bound on the probability that a pair at the threshold shares no band.
MISS = 1e-6
#: Nodes are compared in blocks of about this many, or of this many bytes of shingles.
BLOCK = 256
BLOCK_BYTES = 8 << 20
#: Signatures may fall short of the threshold by this many standard deviations before a pair is ruled out.
SLACK = 5.0
#: Sets of shingles that more than one row in this many has are sent to all tasks.
COMMON = 1000


def band_count(threshold: float) -> int:
    """Bands of ``ROWS`` values, an even number, half of them of minima and half of maxima."""
    return 2 * math.ceil(math.log(MISS) / math.log1p(-(threshold**ROWS)) / 2)


def shingle_set(text: bytes, size: int) -> np.ndarray:
    """Sorted distinct hashes of the ``size``-word shingles; a shorter text is one shingle, an empty one none."""
    words, _ = hash_words(text)
    size = min(size, len(words))
    if not size:
        return words
    joined = words[: len(words) - size + 1]
    for k in range(1, size):
        joined = mix(joined) + words[k : len(words) - size + 1 + k]
    return np.unique(mix(joined + np.uint64(size)))


def signature(shingles: np.ndarray, bands: int) -> np.ndarray:
    """``bands`` 64-bit bands of a non-empty set, each packing one byte of ``ROWS`` min-max values."""
    factors = seeds(bands * ROWS // 2) | np.uint64(1)
    low, high = np.full(len(factors), np.iinfo(np.uint64).max), np.zeros(len(factors), dtype=np.uint64)
    for at in range(0, len(shingles), 1024):
        values = factors[:, None] * shingles[None, at : at + 1024]
        low, high = np.minimum(low, values.min(axis=1)), np.maximum(high, values.max(axis=1))
    return (np.concatenate([low, high]) >> np.uint64(24)).astype(np.uint8).view(np.int64)


def _sign(batches: Iterable[pa.RecordBatch], shingle: int, bands: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in utf8_texts(batch.column("text")):
            found = shingle_set(text, shingle)
            sums = [int(mix(found ^ s).sum().astype(np.int64)) for s in seeds(2)]
            rows.append((len(found), *sums, signature(found, bands) if len(found) else None))
        n, set_a, set_b, kept = zip(*rows)
        arrays = [batch.column("id"), pa.array(n, pa.int64()), pa.array(set_a), pa.array(set_b), pa.array(kept, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(arrays, ["id", "n", "set_a", "set_b", "bands"])


def _pack_sets(batches: Iterable[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(text, shingle).tobytes() for text in utf8_texts(batch.column("text"))]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sets, pa.binary())], ["node", "shingles"])


def _confirm(batches: Iterable[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose full sets reach the threshold."""
    for batch in batches:
        sets = zip(batch.column("set_u").to_pylist(), batch.column("set_v").to_pylist())
        keep = [_reaches(a, b, threshold) for a, b in sets]
        yield batch.select(["u", "v"]).filter(pa.array(keep, pa.bool_()))


def _reaches(a: bytes, b: bytes, threshold: float) -> bool:
    """Whether two packed shingle sets reach the threshold, in whole hundredths."""
    share, total = round(threshold * 100), (len(a) + len(b)) // 8
    if 100 * min(len(a), len(b)) < share * max(len(a), len(b)):
        return False
    both = np.intersect1d(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), assume_unique=True).size
    return 100 * both >= share * (total - both)


def _compare_blocks(batches: Iterable[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """Pairs of nodes of different groups from two blocks.

    Blocks of one centre bring their shingles and give confirmed pairs.
    Blocks of a bucket (``band`` not null) give pairs of different centres
    whose signatures allow the threshold, each for its first shared band only.
    """
    for batch in batches:
        pairs = []
        for row in range(batch.num_rows):
            band = batch.column("band")[row].as_py()
            left, right = (dict(zip(NODE, batch.column(side)[row].values.flatten())) for side in ("left", "right"))
            bands = [side["bands"].flatten().to_numpy().reshape(len(side["node"]), -1) for side in (left, right)]
            u, group_u, centre_u = (left[c].to_numpy() for c in ("node", "group", "centre"))
            v, group_v, centre_v = (right[c].to_numpy() for c in ("node", "group", "centre"))
            stray_v = right["stray"].to_numpy(zero_copy_only=False)
            values = bands[1].shape[1] * ROWS
            least = values * (threshold - SLACK * math.sqrt(threshold * (1 - threshold) / values))
            for i in range(len(u)):
                near = (group_v != group_u[i]) & (~stray_v | (u[i] < v))
                near = np.flatnonzero(near if band is None else near & (centre_v != centre_u[i]))
                near = near[(bands[1][near].view(np.uint8) == bands[0][i].view(np.uint8)).sum(axis=1) >= least]
                if band is None:
                    own = left["shingles"][i].as_py()
                    near = [j for j in near if _reaches(own, right["shingles"][int(j)].as_py(), threshold)]
                else:
                    near = near[(bands[1][near] == bands[0][i]).argmax(axis=1) == band]
                pairs += [(u[i], v[j]) for j in near]
        columns = zip(*pairs) if pairs else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["u", "v"])


NODE = ["node", "group", "centre", "stray", "bands", "shingles"]


def _paired_blocks(nodes: DataFrame, keys: list[str], blocks: Column) -> DataFrame:
    """Blocks of stray nodes beside all blocks that share their ``keys``, as columns ``band``, ``left`` and ``right``."""
    packed = materialise(
        nodes.withColumn("block", F.pmod(F.xxhash64("node"), blocks))
        .groupBy(*keys, "block", "stray")
        .agg(F.collect_list(F.struct(*NODE)).alias("members"))
    )
    left = packed.where("stray").select(*keys, F.col("members").alias("left"))
    both = left.join(packed.select(*keys, F.col("members").alias("right")), keys)
    return both.select(F.col("band") if "band" in keys else F.lit(None).cast("int").alias("band"), "left", "right")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Per row of ``docs``: id, number of distinct shingles and ``component_id``.

    ``component_id`` is the least id reachable over links between texts whose
    shingle sets have a Jaccard similarity of at least ``threshold`` (in
    whole hundredths).  Ids are integers.  Null and wordless texts have no
    shingles and link with nothing.  Rows that share an id are one node.  A
    row without an id belongs to the component of an equal text that has
    one, else its component is null.  An empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    bands = band_count(threshold)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = materialise(
        texts.mapInArrow(
            partial(_sign, shingle=shingle, bands=bands), "id long, n long, set_a long, set_b long, bands array<long>"
        )
    )
    sets = signed.where("n > 0").groupBy("set_a", "set_b").agg(F.min("id").alias("node"), F.count("*").alias("copies"))
    sets = sets.where("node is not null")
    nodes = signed.where("n > 0").join(sets, (signed.id == sets.node) & (signed.set_a == sets.set_a), "left_semi")
    nodes = nodes.select(F.col("id").alias("node"), "bands")

    buckets = nodes.select("node", F.posexplode("bands").alias("band", "key"))
    shared = buckets.groupBy("band", "key").agg(F.count("*").alias("size")).where("size > 1")
    buckets = materialise(buckets.join(shared, ["band", "key"]))
    sets_of = materialise(
        texts.where("id is not null")
        .join(buckets.select(F.col("node").alias("id")).distinct(), "id", "left_semi")
        .mapInArrow(partial(_pack_sets, shingle=shingle), "node long, shingles binary")
    )

    def confirmed(pairs: DataFrame) -> DataFrame:
        full = pairs.join(sets_of.toDF("u", "set_u"), "u").join(sets_of.toDF("v", "set_v"), "v")
        return materialise(full.mapInArrow(partial(_confirm, threshold=threshold), "u long, v long"))

    company = buckets.groupBy("node").agg(F.sum("size").alias("company"))
    ranked = buckets.join(company, "node").withColumn("rank", F.struct("company", -F.col("node")))
    centres = ranked.groupBy("band", "key").agg(F.max("rank").alias("centre"))
    nearest = ranked.join(centres, ["band", "key"]).groupBy("node").agg(F.max("centre").alias("centre"))
    nearest = nearest.select(F.col("node").alias("u"), (-F.col("centre.col2")).alias("v"))
    links = confirmed(nearest.where("u != v"))

    # the group of a node: the centre it is linked to, followed twice; groups still apart are compared again below
    groups = links.toDF("node", "group")
    for _ in range(2):
        onward = links.toDF("group", "next")
        groups = groups.join(onward, "group", "left").select("node", F.coalesce("next", "group").alias("group"))
    compare = partial(_compare_blocks, threshold=threshold)
    placed = nearest.toDF("node", "centre").join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
    placed = materialise(placed.join(nodes, "node"))

    stray = F.col("group") == F.col("node")
    family = placed.join(sets_of, "node").where("node != centre").withColumn("stray", stray)
    sizes = family.groupBy("centre").agg(
        F.count("*").alias("n"), F.sum(F.octet_length("shingles")).alias("bytes"), F.max("stray").alias("apart")
    )
    family = family.join(sizes.where("apart and n > 1").withColumnRenamed("centre", "shared"), F.col("centre") == F.col("shared"))
    count = F.greatest(F.ceil(F.col("n") / BLOCK), F.ceil(F.col("bytes") / BLOCK_BYTES))
    links = links.unionByName(materialise(_paired_blocks(family, ["shared"], count).mapInArrow(compare, "u long, v long")))

    grouped = buckets.join(placed, "node")
    main = (
        grouped.groupBy("band", "key", "group").agg(F.count("*").alias("members"), F.min("centre").alias("low"), F.max("centre").alias("high"))
        .groupBy("band", "key").agg(F.max_by("group", "members").alias("main"), F.count("*").alias("groups"), F.min("low").alias("low"), F.max("high").alias("high"))
        .where("groups > 1 and low != high")
    )
    mixed = grouped.join(main, ["band", "key"]).withColumn("stray", F.col("group") != F.col("main")).withColumn("shingles", F.lit(None).cast("binary"))
    pairs = _paired_blocks(mixed, ["band", "key"], F.ceil(F.col("size") / BLOCK)).mapInArrow(compare, "u long, v long")
    links = links.unionByName(confirmed(pairs))

    components = connected_components(links, "u", "v")
    placed = sets.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    placed = materialise(placed.select("set_a", "set_b", "component", "copies"))
    # fewer than COMMON sets can each hold more than this share of all rows, so they may be broadcast
    common = F.col("copies") * COMMON > signed.count()
    rows, keys = signed.select("id", "n", "set_a", "set_b"), ["set_a", "set_b"]
    widespread = F.broadcast(placed.where(common))
    others = rows.where("n > 0").join(widespread, keys, "left_anti").join(placed.where(~common), keys, "left")
    wordless = rows.where("n = 0").withColumn("component", F.lit(None).cast("long"))
    members = [part.select("id", "n", "component") for part in (rows.join(widespread, keys), others, wordless)]
    return reduce(DataFrame.unionByName, members).select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents that share at least 85% of their three-word shingles; the least id of a group is kept."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    found = near_duplicates(docs, shingle=3, threshold=0.85)
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
