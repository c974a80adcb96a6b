"""Seeded, exact and skew-safe sampling, splitting and fold assignment.

Every row gets a pseudo-random key ``u`` in [0, 1) from a 64-bit hash of
its id and the seed, so the same seed on the same input always draws the
same rows, on any cluster layout.  Drawing ``q`` rows of a stratum means
taking its ``q`` smallest keys, which is a uniform draw without
replacement.

Nothing here sorts a whole stratum in one window partition:

* ``quota_sample`` counts the rows of every stratum in narrow key buckets.
  Buckets below the one where the quota is reached are taken whole, and only
  the rows of that one bucket are ranked.
* ``stratified_rank`` splits each stratum into key buckets, ranks inside
  each bucket and adds the sizes of the lower buckets, so even a stratum
  holding a third of the data is ranked by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TWO_63 = float(2**63)


def uniform_key(id_col: Column, seed: int) -> Column:
    """A deterministic pseudo-random double in [0, 1) per id and seed."""
    h = F.xxhash64(id_col, F.lit(int(seed)).cast("bigint"))
    return F.abs(h.cast("double")) / F.lit(TWO_63)


def quota_sample(
    df: DataFrame, stratum: str, quotas: dict[str, int], seed: int, id_col: str = "rec_id", buckets: int = 4096
) -> DataFrame:
    """``min(quota, available)`` rows of every stratum drawn uniformly without replacement.

    Strata missing from ``quotas`` are not drawn.  The result carries a
    ``draw_key`` column (the row's key) that can order the output.  ``df``
    is read three times, so callers materialise it first.
    """
    keyed = (
        df.where(F.col(stratum).isin(list(quotas)))
        .withColumn("draw_key", uniform_key(F.col(id_col), seed))
        .withColumn("_bucket", F.floor(F.col("draw_key") * buckets))
    )
    quota = F.lit(0)
    for s, q in quotas.items():
        quota = F.when(F.col(stratum) == s, F.lit(q)).otherwise(quota)
    lower = Window.partitionBy(stratum).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = keyed.groupBy(stratum, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    wanted = sizes.withColumn("_left", quota - F.coalesce(F.sum("_n").over(lower), F.lit(0))).where("_left > 0")
    # at most (#quotas x buckets) rows: a proven bound, so it is broadcast
    drawn = keyed.join(F.broadcast(wanted), on=[stratum, "_bucket"])
    edge = Window.partitionBy(stratum).orderBy("draw_key", id_col)
    last = drawn.where("_n > _left").withColumn("_rank", F.row_number().over(edge)).where("_rank <= _left")
    columns = [*df.columns, "draw_key"]
    return drawn.where("_n <= _left").select(columns).unionByName(last.select(columns))


def stratified_rank(df: DataFrame, strata: list[str], seed: int, id_col: str = "rec_id", buckets: int = 64) -> DataFrame:
    """Exact 1-based rank of every row by its key within its stratum, plus the stratum size.

    Adds ``draw_key``, ``stratum_rank`` and ``stratum_size``.
    """
    keyed = df.withColumn("draw_key", uniform_key(F.col(id_col), seed)).withColumn(
        "_bucket", F.least(F.floor(F.col("draw_key") * buckets), F.lit(buckets - 1)).cast("int")
    )
    sizes = keyed.groupBy(*strata, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    lower = Window.partitionBy(*strata).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        *strata,
        "_bucket",
        F.coalesce(F.sum("_n").over(lower), F.lit(0)).alias("_offset"),
        F.sum("_n").over(Window.partitionBy(*strata)).alias("stratum_size"),
    )
    inner = Window.partitionBy(*strata, "_bucket").orderBy("draw_key", id_col)
    ranked = keyed.withColumn("_local", F.row_number().over(inner))
    # offsets has at most (#strata x buckets) rows: a proven bound, so it is broadcast.
    return (
        ranked.join(F.broadcast(offsets), on=[*strata, "_bucket"], how="inner")
        .withColumn("stratum_rank", (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_bucket", "_local", "_offset")
    )


def stratified_split(df: DataFrame, label: str, fraction: float, seed: int, id_col: str = "rec_id") -> DataFrame:
    """Add ``split`` ('train'/'test') with round(fraction x n) train rows per class."""
    ranked = stratified_rank(df, [label], seed, id_col)
    n_train = F.floor(F.col("stratum_size") * F.lit(fraction) + F.lit(0.5))
    return ranked.withColumn(
        "split", F.when(F.col("stratum_rank") <= n_train, F.lit("train")).otherwise(F.lit("test"))
    ).drop("draw_key", "stratum_rank", "stratum_size")


def stratified_folds(df: DataFrame, label: str, k: int, seed: int, id_col: str = "rec_id") -> DataFrame:
    """Add ``fold`` in 1..k; within each class fold sizes differ by at most one."""
    ranked = stratified_rank(df, [label], seed, id_col)
    return ranked.withColumn("fold", (((F.col("stratum_rank") - 1) % k) + 1).cast("int")).drop(
        "draw_key", "stratum_rank", "stratum_size"
    )


def group_folds(df: DataFrame, label: str, group: str, k: int) -> DataFrame:
    """Add ``fold``, from 1 to at most ``k``, so that all rows of a ``group`` share a fold.

    The groups of each class are dealt out by size.  There are no more folds
    than the class with the fewest groups can fill; with a single group in a
    class, everything is in one fold.
    """
    sizes = df.groupBy(label, group).agg(F.count("*").alias("_n"))
    fewest = sizes.groupBy(label).count().agg(F.min("count")).first()[0] or 1
    by_size = Window.partitionBy(label).orderBy(F.col("_n").desc(), group)  # one row per group
    dealt = sizes.withColumn("fold", ((F.row_number().over(by_size) - 1) % min(k, fewest) + 1).cast("int"))
    return df.join(dealt.drop("_n"), [label, group])


def balance(df: DataFrame, label: str, classes: list[str], seed: int, id_col: str = "rec_id") -> DataFrame:
    """Downsample every class to the size of the smallest of ``classes``."""
    sizes = {r[0]: r[1] for r in df.where(F.col(label).isin(classes)).groupBy(label).count().collect()}
    m = min(sizes.get(c, 0) for c in classes)
    return quota_sample(df, label, {c: m for c in classes}, seed, id_col).drop("draw_key")
