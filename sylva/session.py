"""Session helpers: a tuned local session for tests and the shared work folder.

On a cluster the session comes from the platform; the library only reads
``spark.checkpoint.dir`` from it to find the shared folder where it keeps
checkpoints, saved models and streaming state.  A private temporary folder
is created only for local sessions that have none configured.
"""

from __future__ import annotations

import os
import tempfile
import threading
import zipfile

from pyspark.sql import SparkSession

WORKSPACE_CONF = "spark.checkpoint.dir"


def local_session(app_name: str = "sylva", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured the way the tests and the timing script use it."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    workspace(spark)
    return spark


def workspace(spark: SparkSession) -> str:
    """Shared folder for checkpoints, models and stream state.

    Taken from ``spark.checkpoint.dir`` (or the SparkContext checkpoint
    directory).  Only a local-mode session without one gets a folder of its
    own on this machine (kept between runs, so saved models are reused); a
    cluster session without one is an error, because a machine-local folder
    would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    path = spark.conf.get(WORKSPACE_CONF, None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {WORKSPACE_CONF} to a shared folder for checkpoints and models")
        path = os.path.join(tempfile.gettempdir(), f"sylva-workspace-{os.getuid()}")
        os.makedirs(path, exist_ok=True)
        spark.conf.set(WORKSPACE_CONF, path)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def materialise(df):
    """Write ``df`` to the shared checkpoint folder and cut its lineage.

    Used for intermediates that several later stages read, so that they are
    computed once, survive executor loss and keep later plans short.
    """
    workspace(df.sparkSession)
    return df.checkpoint(eager=True)


def workspace_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared work folder."""
    return os.path.join(workspace(spark), *parts)


def hadoop_path(spark: SparkSession, path: str):
    """A Hadoop path object and the file system it lies in."""
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return location, location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def file_status(spark: SparkSession, path: str):
    """Hadoop's status of a file or folder in any store that Spark reads, or None if there is none."""
    location, store = hadoop_path(spark, path)
    return store.getFileStatus(location) if store.exists(location) else None


def qualified_path(spark: SparkSession, path: str) -> str:
    """``path`` with its store, the same from whatever folder the driver runs."""
    location, store = hadoop_path(spark, path)
    return store.makeQualified(location).toString()


def move_into_place(spark: SparkSession, fresh: str, path: str) -> str:
    """Rename the finished folder ``fresh`` to ``path`` unless another job was faster; return where it lies now."""
    (source, store), (target, _) = hadoop_path(spark, fresh), hadoop_path(spark, path)
    return path if not store.exists(target) and store.rename(source, target) else fresh


def input_snapshot(spark: SparkSession, paths: list[str]) -> str:
    """Names, sizes and times of all files at and below ``paths``, one line each; it changes when an input does."""
    lines = []
    for path in paths:
        location, store = hadoop_path(spark, path)
        files = store.listFiles(location, True) if store.exists(location) else None
        while files and files.hasNext():
            found = files.next()
            lines.append(f"{found.getPath()} {found.getLen()} {found.getModificationTime()}")
    return "\n".join(sorted(lines))


_SHIPPED: set[str] = set()
_SHIPPING = threading.Lock()


def ship_package(spark: SparkSession | None = None) -> None:
    """Make this package importable by local Python workers.

    Python workers import the helpers used by pandas UDFs and
    ``mapInPandas`` by module name.  On a cluster the package is deployed
    with the job (``--py-files`` or an installed wheel); a local session
    started from another directory gets a zip of the package added once per
    application.
    """
    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        return
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        return
    with _SHIPPING:  # jobs may start from several threads
        if sc.applicationId not in _SHIPPED:
            sc.addPyFile(_zip_package())
            _SHIPPED.add(sc.applicationId)


def _zip_package() -> str:
    """Zip the sources of this package into a new temporary folder."""
    root = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="sylva-pkg-"), "sylva.zip")
    with zipfile.ZipFile(target, "w") as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    return target
