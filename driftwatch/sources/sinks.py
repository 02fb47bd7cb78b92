"""Writers for the tables the monitor keeps: results, reports, logs, profiles.

Plain Parquet folders.  Large tables replace only the partitions that an
update touches (dynamic partition overwrite); small ones get the new rows
appended, and readers take the latest rows of each key.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.session import materialise


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a written Parquet table."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")) or (
        fs.exists(hpath) and len(fs.listStatus(hpath)) > 0
    )


def overwrite(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace the whole table at ``path``."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def append(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Add rows to the table at ``path``."""
    w = df.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str], reads_path: bool = False) -> None:
    """Replace only the partitions present in ``df``; the others stay as they are.

    ``reads_path`` says that ``df`` reads the table it replaces, so that its
    rows are stored elsewhere first.
    """
    stable = materialise(df) if reads_path else df
    (
        stable.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """The table at ``path``, or an empty frame of ``schema`` when it was never written."""
    if table_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def save_latest(df: DataFrame, path: str, replace_all: bool = False) -> None:
    """Adds a small table's rows to those at ``path``, stamped with the time; with ``replace_all`` they are all that stays."""
    stamped = df.withColumn("saved_at", F.lit(time.time_ns() // 1000)).coalesce(1)
    (overwrite if replace_all else append)(stamped, path)


def read_latest(spark: SparkSession, path: str, schema: str, key: str = "week") -> DataFrame:
    """The rows that :func:`save_latest` saved last for each ``key``."""
    rows = read_or_empty(spark, path, f"{schema}, saved_at long")
    last = rows.groupBy(key).agg(F.max("saved_at").alias("saved_at"))
    return rows.join(last, [key, "saved_at"]).select(*rows.drop("saved_at").columns)


def content_key(spark: SparkSession, path: str) -> str:
    """A short name for the present content of a table: it follows from its files' names, sizes and times."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(folder, True)
    seen = []
    while files.hasNext():
        file = files.next()
        seen.append(f"{file.getPath()} {file.getLen()} {file.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(seen)).encode()).hexdigest()[:20]


def computed_once(spark: SparkSession, path: str, compute: Callable[[], DataFrame]) -> DataFrame:
    """The table kept under ``path``, computed on first use.

    Every attempt writes a folder of its own and any complete one is read, so
    runs at the same time don't disturb each other.
    """
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    tries = [str(f.getPath()) for f in fs.listStatus(folder)] if fs.exists(folder) else []
    done = next((t for t in sorted(tries) if fs.exists(spark._jvm.org.apache.hadoop.fs.Path(t, "_SUCCESS"))), None)
    if done is None:
        done = f"{path}/{uuid.uuid4().hex}"
        compute().write.parquet(done)
    return spark.read.parquet(done)
