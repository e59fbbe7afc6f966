"""Session helpers: a sensible local session and the shared working folder.

Jobs that must cut lineage or stage output write under the folder named by
``spark.checkpoint.dir``, which on a cluster is shared storage that survives
the loss of an executor.  The setting is read from the session; only when it is
unset (a laptop or a test) is a private folder created and registered.
"""

from __future__ import annotations

import contextlib
import re
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Parquet writers look at their memory after 100 rows at first; rows of several MB need a look after each.
LARGE_ROWS = {f"parquet.{part}.size.row.check.{end}": "1" for part in ("page", "block") for end in ("min", "max")} | {"parquet.block.size": str(32 << 20)}


def local_session(app_name: str = "stratus", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured the way the jobs expect to run."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "4096")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables.

    Uses ``spark.checkpoint.dir`` when the cluster names one (Spark applies it
    when the context starts).  Otherwise a new private folder is created and
    registered with ``SparkContext.setCheckpointDir`` if the master is local;
    on a cluster each executor would write to its own disk, so that is an error.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not re.fullmatch(r"local(\[[^\]]*\])?", master):
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share; the master is {master}")
    private = tempfile.mkdtemp(prefix="stratus-")
    spark.sparkContext.setCheckpointDir(private)
    return private


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the filesystem that Spark itself would read it from."""
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hpath)


def complete_folders(spark: SparkSession, root: str, prefix: str) -> list[str]:
    """Folders below ``root`` whose write job has committed, in order of their names."""
    if not path_exists(spark, root):
        return []
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(root).getFileSystem(spark._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in files.listStatus(path(root)) if s.isDirectory()]
    return [f"{root}/{n}" for n in sorted(names) if n.startswith(prefix) and files.exists(path(f"{root}/{n}/_SUCCESS"))]


def materialize(df, name: str, options: dict[str, str] | None = None):
    """Write ``df`` as a Parquet table under the shared folder and read it back.

    This cuts the lineage (a lost executor re-reads the table instead of
    recomputing the plan) and computes the plan once; ``checkpoint()`` would
    compute it a second time to write it unless it were cached first.
    ``options`` are for the writer, such as ``LARGE_ROWS``.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("errorifexists").options(**(options or {})).parquet(path)
    return spark.read.parquet(path)


@contextlib.contextmanager
def small_batches(spark: SparkSession, rows: int) -> Iterator[None]:
    """Hand at most ``rows`` rows at a time to Python workers in the jobs that run within.

    Both sides of the exchange hold a whole batch, which is tens of MB with Spark's usual 10,000 rows of text.
    A smaller limit of the session stays.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(int(before), rows) if int(before) > 0 else rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)


class ScratchTables:
    """Materialise intermediate tables under the shared folder and remove them afterwards.

    Use as ``stage(df, name)`` wherever :func:`materialize` fits; ``cleanup()``
    deletes exactly the folders this object created, nothing else.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.paths: list[str] = []

    def __call__(self, df, name: str):
        path = scratch_path(self.spark, name)
        df.write.mode("errorifexists").parquet(path)
        self.paths.append(path)
        return self.spark.read.parquet(path)

    def cleanup(self) -> None:
        jvm = self.spark._jvm
        conf = self.spark._jsc.hadoopConfiguration()
        for path in self.paths:
            hpath = jvm.org.apache.hadoop.fs.Path(path)
            hpath.getFileSystem(conf).delete(hpath, True)
        self.paths = []
