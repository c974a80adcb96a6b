"""Tables kept as versions: a new version replaces the partitions that it holds, and no file is ever deleted."""

from __future__ import annotations

import datetime as dt
import uuid
from copy import deepcopy

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sylva.session import move_into_place


def write_version(rows: DataFrame, table: str, part: str = "institution") -> str:
    """Write ``rows`` as the next version of ``table``, in folders by ``part``; return the version's folder.

    The version gets its name when it is complete, so a job stopped midway
    changes nothing for readers.
    """
    table, name = table.rstrip("/"), f"version={dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S.%f}"
    fresh = f"{table}/_{uuid.uuid4().hex}"
    rows.write.partitionBy(part).parquet(fresh)
    return move_into_place(rows.sparkSession, fresh, f"{table}/{name}")


def read_latest(spark: SparkSession, table: str, schema: StructType, part: str = "institution") -> DataFrame:
    """The rows that were written last for each value of ``part`` (null is a value)."""
    written = spark.read.schema(deepcopy(schema).add("version", "string")).parquet(table)
    # reads no more than the folder names; one row per value
    latest = written.groupBy(F.col(part).alias("value")).agg(F.max("version").alias("latest"))
    current = F.col(part).eqNullSafe(F.col("value")) & (F.col("version") == F.col("latest"))
    return written.join(F.broadcast(latest), current).select(*schema.fieldNames())
