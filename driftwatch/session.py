"""Session settings and the storage root for tables the jobs write."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

STORE_CONF = "spark.driftwatch.store"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "driftwatch", driver_memory: str = "8g") -> SparkSession:
    """A session with the settings the library assumes: UTC, adaptive execution, no UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the session; only a local session without one gets a fresh
    private folder, because a machine-local folder is useless to a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    path = tempfile.mkdtemp(prefix="driftwatch-ckpt-")
    sc.setCheckpointDir(path)
    spark.conf.set("spark.checkpoint.dir", path)
    return sc.getCheckpointDir() or path


def store_root(spark: SparkSession) -> str:
    """Root folder for tables the jobs write (profiles, results, logs, models).

    ``spark.driftwatch.store`` when set, else a folder beside the checkpoints.
    """
    root = spark.conf.get(STORE_CONF, None)
    if root:
        return root.rstrip("/")
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/driftwatch-store"


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the store root for one run of a job."""
    return f"{store_root(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"


def materialise(df):
    """Write ``df`` as a Parquet table in the checkpoint folder and continue from it.

    Cuts the lineage (and the plan) of an intermediate result that later
    steps read several times.  The plan runs once, the copy is columnar
    (later reads prune columns and push filters down), and it lives in the
    shared checkpoint folder, so it survives lost executors.  The copy is
    deleted when the session's JVM ends.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/driftwatch-tables/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)


def together(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Results of independent ``steps``, whose Spark jobs are submitted at the same time."""
    checkpoint_dir(spark)
    with ThreadPoolExecutor(len(steps)) as pool:
        return [started.result() for started in [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]]
