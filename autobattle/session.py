"""Session helpers: the shared work folder and a local session for tests."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


_local_roots: dict[str, str] = {}


def work_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and job outputs.

    The cluster names it in ``spark.checkpoint.dir``.  Only a local session
    without that setting gets a fresh folder, one per application; a cluster
    session without it is a configuration error, since a machine-local folder
    is not visible to other executors.
    """
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_KEY, None) or _local_roots.get(context.applicationId)
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder shared by all executors")
        root = _local_roots[context.applicationId] = tempfile.mkdtemp(prefix="autobattle-")
    return root.rstrip("/")


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the work root for one run of a job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("autobattle")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def materialize(df, name: str):
    """Write ``df`` to a fresh Parquet folder under the work root and read it back.

    This cuts the lineage like ``checkpoint()`` but computes the plan once
    (a reliable checkpoint of an uncached plan runs it a second time to
    write the files), and the stored copy is columnar and compressed.
    """
    spark = df.sparkSession
    path = new_work_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
