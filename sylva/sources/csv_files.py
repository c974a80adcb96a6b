"""Reading folders of CSV files whose headers differ.

Classified outputs and review files are CSVs written per institution or per
round, not always with the same columns.  ``read_pooled`` reads every file
with Spark's CSV reader (multi-line quoted fields allowed) and pools them
by column name; ``harmonise`` maps header aliases, ignoring case, onto one
set of output columns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sylva.session import hadoop_path


def list_files(spark: SparkSession, folder: str, suffix: str = ".csv") -> list[str]:
    """Files below ``folder`` whose names end in ``suffix`` (any case), via the Hadoop file system."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    it = fs.listFiles(root, True)
    out = []
    while it.hasNext():
        p = it.next().getPath().toString()
        if p.lower().endswith(suffix):
            out.append(p)
    return sorted(out)


# A quoted empty field is an empty text and an unquoted one is null, so the
# reader's own mark for null is a character that no text holds.
READ_OPTIONS = {"header": True, "multiLine": True, "escape": '"', "mode": "FAILFAST", "nullValue": "\x00"}
WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

#: Rows that a file for people holds at most; common spreadsheets take 1,048,576.
ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, folder: str, partition_by: list[str] = (), rows_per_file: int = 0) -> None:
    """Write ``df`` into a new folder of CSV files that ``read_pooled`` reads back unchanged (0: files of any size)."""
    df.write.options(**WRITE_OPTIONS, maxRecordsPerFile=rows_per_file).partitionBy(*partition_by).csv(folder)


def write_sorted_csv(df: DataFrame, folder: str, order: list[Column], rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write ``df`` in ``order`` as one CSV file, or as several in name order when it has more than ``rows_per_file`` rows.

    ``df`` is read twice, so it should be materialised or cheap.
    """
    n_files = max(1, -(-df.count() // rows_per_file))
    write_csv(df.repartitionByRange(n_files, *order).sortWithinPartitions(*order), folder)


def write_csv_per_value(df: DataFrame, by: str, folder: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write one CSV file for every value of ``by``, in a folder ``by_<column>=<value>``; the column stays in the file.

    A value with more than ``rows_per_file`` rows is dealt over several
    tasks and files, so no task writes all of a very common value.
    Null is a value; an empty table gives no files.  ``df`` is read twice.
    """
    value, files = f"by_{by}", "files_of_value"
    sizes = df.groupBy(F.col(by).alias(value)).agg(F.ceil(F.count(F.lit(1)) / rows_per_file).alias(files))
    dealt = df.join(sizes, F.col(by).eqNullSafe(F.col(value)))
    file = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.col(files))
    write_csv(dealt.repartition(F.col(value), file).drop(files), folder, [value], rows_per_file)


def _header(spark: SparkSession, path: str) -> str | None:
    """The first line of a file, None for an empty file."""
    location, store = hadoop_path(spark, path)
    java = spark.sparkContext._jvm.java.io
    lines = java.BufferedReader(java.InputStreamReader(store.open(location), "UTF-8"))
    try:
        return lines.readLine()
    finally:
        lines.close()


def read_pooled(spark: SparkSession, folder: str) -> DataFrame:
    """All CSV files of a folder pooled by column name, as strings, with their file name.

    Columns missing from a file are null for its rows.  Files with the same
    header are read by one scan, so differing headers never shift values
    between columns and the plan grows with the layouts, not with the files.
    """
    layouts: dict[str, list[str]] = {}
    for path in list_files(spark, folder):
        header = _header(spark, path)
        if header is not None:
            layouts.setdefault(header, []).append(path)
    if not layouts:
        return spark.createDataFrame([], "file_name string")
    frames = [
        spark.read.options(**READ_OPTIONS).csv(paths).select("*", F.col("_metadata.file_name").alias("file_name"))
        for paths in layouts.values()
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """The columns of ``schema`` in its order and types; those that ``df`` lacks are null."""
    return df.select(
        *[(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema]
    )


def harmonise(df: DataFrame, aliases: dict[str, list[str]]) -> DataFrame:
    """Select one column per output name from the first header alias present (ignoring case).

    An output whose aliases are all absent is a null string column.
    """
    present = {c.lower(): c for c in df.columns}
    cols = []
    for out, names in aliases.items():
        source = next((present[n.lower()] for n in names if n.lower() in present), None)
        cols.append(F.col(source).alias(out) if source else F.lit(None).cast("string").alias(out))
    return df.select(*cols)
