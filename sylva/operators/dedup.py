"""Near-duplicate abstracts by word-shingle MinHash with banded LSH.

1. Each abstract becomes the set of its 5-word shingles (64-bit hashes).
2. Exact copies (identical shingle sets) are collapsed to one
   representative before any pairing, so a large group of copies never
   enters the bucket join.
3. Each representative gets ``bands x rows`` MinHash values (a
   vectorised numpy helper over each shingle set); each band's values hash
   to a bucket key.  Representatives sharing a bucket in any band are
   candidates.  With 20 bands of 5 rows a pair of similarity 0.9 becomes a
   candidate with probability above 1 - 1e-7, while pairs of similarity
   0.3 rarely do.
4. Candidates are verified with their exact Jaccard similarity
   (``array_intersect`` / ``array_union`` sizes) and kept from
   ``threshold`` upwards.
5. Pairs are expanded back to record ids: every member of a copy group
   pairs with every member of a similar group, and members of one copy
   group pair with each other (similarity 1).  That expansion is the
   requested output itself and grows with the square of a copy group.
6. Clusters instead join each record to the connected component of its
   group in the graph of similar groups: output linear in the records.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sylva.operators.components import connected_components
from sylva.session import materialise, ship_package

BANDS = 20
ROWS = 5
SHINGLE = 5


def with_shingle_hashes(docs: DataFrame, text_col: str, out_col: str = "sh", size: int = SHINGLE) -> DataFrame:
    """Add the distinct hashes of the ``size``-word shingles of lower-cased, white-space split text.

    The words are the argument of a lambda and the hashes come out of a
    generator.  Catalyst can't inline either into the places where they are
    used, so every text is split and hashed once.  Texts of fewer than
    ``size`` words get null.
    """
    words = F.split(F.regexp_replace(F.lower(F.col(text_col)), r"(?U)^\s+|\s+$", ""), r"(?U)\s+")

    def hashes(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(words) - size)
        shingles = F.transform(starts, lambda at: F.xxhash64(F.concat_ws(" ", *[F.get(words, at + k) for k in range(size)])))
        return F.when(F.size(words) >= size, F.sort_array(F.array_distinct(shingles)))

    return docs.select("*", F.explode(F.transform(F.array(words), hashes)).alias(out_col))


def _splitmix(x: np.ndarray) -> np.ndarray:
    """SplitMix64 finaliser on unsigned 64-bit integers (wrapping arithmetic)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _seeds(n: int) -> np.ndarray:
    return _splitmix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


@F.pandas_udf(T.ArrayType(T.LongType()))
def _minhash(sets: pd.Series) -> pd.Series:
    seeds = _seeds(BANDS * ROWS)
    out = []
    with np.errstate(over="ignore"):
        for arr in sets:
            h = np.asarray(arr, dtype=np.int64).view(np.uint64)
            mixed = _splitmix(h[:, None] ^ seeds[None, :])
            out.append(mixed.min(axis=0).view(np.int64))
    return pd.Series(out)


def minhash(hashes):
    """``BANDS x ROWS`` MinHash values of a hash set: the least of a seeded mix per value.

    Vectorised with numpy over a whole set at a time (Arrow batches of
    rows), a few microseconds per set.
    """
    ship_package()
    return _minhash(hashes)


def similar_groups(
    docs: DataFrame, id_col: str = "rec_id", text_col: str = "abstract", threshold: float = 0.8
) -> tuple[DataFrame, DataFrame]:
    """Copy groups and the pairs of groups whose shingle sets are near copies.

    Returns ``members`` (``gid``, ``member``): every record with at least
    ``SHINGLE`` words and the id of its copy group, and ``similar`` (``ga``,
    ``gb``, ``jaccard``): pairs of distinct groups, ``ga < gb``, with exact
    Jaccard similarity from ``threshold`` upwards.
    """
    sets = with_shingle_hashes(docs.select(id_col, text_col), text_col).select(id_col, "sh")
    # the shingle sets feed the copy groups and the member table: computed once
    sets = materialise(sets.where(F.col("sh").isNotNull()).withColumn("gid", F.xxhash64("sh")))
    members = sets.select("gid", F.col(id_col).alias("member"))
    # one shingle set per copy group; partial aggregation keeps a hot group cheap
    groups = sets.groupBy("gid").agg(F.first("sh").alias("sh"))
    # signatures feed three branches below; computing them once matters
    sig = materialise(groups.select("gid", "sh", minhash(F.col("sh")).alias("mh")))
    band_keys = F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda b: F.xxhash64(F.slice(F.col("mh"), b * ROWS + 1, ROWS))
    )
    buckets = sig.select("gid", F.posexplode(band_keys).alias("band", "bucket"))
    a = buckets.select(F.col("gid").alias("ga"), "band", "bucket")
    b = buckets.select(F.col("gid").alias("gb"), "band", "bucket")
    candidates = a.join(b, on=["band", "bucket"]).where(F.col("ga") < F.col("gb")).select("ga", "gb").distinct()
    left = sig.select(F.col("gid").alias("ga"), F.col("sh").alias("sa"))
    right = sig.select(F.col("gid").alias("gb"), F.col("sh").alias("sb"))
    similar = (
        candidates.join(left, on="ga")
        .join(right, on="gb")
        .withColumn("jaccard", F.size(F.array_intersect("sa", "sb")) / F.size(F.array_union("sa", "sb")))
        .where(F.col("jaccard") >= threshold)
        .select("ga", "gb", "jaccard")
    )
    return members, similar


def near_duplicate_pairs(
    docs: DataFrame, id_col: str = "rec_id", text_col: str = "abstract", threshold: float = 0.8
) -> DataFrame:
    """Pairs of distinct records whose shingle sets have Jaccard similarity >= ``threshold``."""
    members, similar = similar_groups(docs, id_col, text_col, threshold)
    across = (
        similar.join(members.withColumnRenamed("gid", "ga").withColumnRenamed("member", "x"), on="ga")
        .join(members.withColumnRenamed("gid", "gb").withColumnRenamed("member", "y"), on="gb")
        .select("x", "y", "jaccard")
    )
    within = (
        members.withColumnRenamed("member", "x")
        .join(members.withColumnRenamed("member", "y"), on="gid")
        .where(F.col("x") < F.col("y"))
        .select("x", "y", F.lit(1.0).alias("jaccard"))
    )
    pairs = across.unionByName(within)
    return pairs.select(
        F.least("x", "y").alias(f"{id_col}_a"), F.greatest("x", "y").alias(f"{id_col}_b"), "jaccard"
    ).where(F.col(f"{id_col}_a") != F.col(f"{id_col}_b"))


def near_duplicate_clusters(
    docs: DataFrame, id_col: str = "rec_id", text_col: str = "abstract", threshold: float = 0.8
) -> DataFrame:
    """Every record that is a near copy of another, with its cluster.

    Clusters are the connected components of the near-copy relation: exact
    copies share a group, and groups with Jaccard similarity >= ``threshold``
    are linked.  ``cluster_id`` is the least record id of the cluster and
    ``cluster_size`` its number of records.  The output has one row per
    record, so a large group of copies costs no more than its rows.
    """
    members, similar = similar_groups(docs, id_col, text_col, threshold)
    # per copy group: least member and size (partial aggregation absorbs a hot group)
    group_stats = materialise(members.groupBy("gid").agg(F.min("member").alias("least"), F.count("*").alias("n")))
    linked = connected_components(similar, "ga", "gb").select(F.col("node").alias("gid"), "component")
    # one row per group from here on, so no key is hot
    per_group = group_stats.join(linked, on="gid", how="left").withColumn(
        "component", F.coalesce("component", "gid")
    )
    clusters = per_group.groupBy("component").agg(
        F.min("least").alias("cluster_id"), F.sum("n").alias("cluster_size")
    )
    group_cluster = (
        per_group.join(clusters, on="component").where(F.col("cluster_size") > 1).select("gid", "cluster_id", "cluster_size")
    )
    return members.join(group_cluster, on="gid").select(
        F.col("member").alias(id_col), "cluster_id", F.col("cluster_size").cast("bigint")
    )
