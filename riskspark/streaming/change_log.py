"""Upsert tables kept as an append-only change log.

Plain Parquet has no MERGE, so an upserted table is stored as a log of
changed rows: each write lands in its own ``seq=<n>`` partition and the
current table is, per key, the rows of the highest sequence number. A
micro-batch that is re-executed after a failure rewrites its own partition
with the same rows, so writes are idempotent and restarts never double-count.
Reading the current table is one aggregation and one join, never a
single-task window; `compact` materialises it when the log grows long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.sources.tables import path_exists

SEQ = "seq"


def append_changes(changes: DataFrame, log_path: str, seq: int) -> None:
    """Write one batch of changed rows under sequence number `seq` (overwriting a partial earlier try)."""
    changes.write.mode("overwrite").parquet(f"{log_path}/{SEQ}={seq}")


def last_seq(spark: SparkSession, log_path: str) -> int:
    """The highest sequence number in the log, or -1 when it is empty."""
    if not path_exists(spark, log_path):
        return -1
    fs_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(log_path)
    fs = fs_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    seqs = [-1]
    for status in fs.listStatus(fs_path):
        name = status.getPath().getName()
        if name.startswith(f"{SEQ}=") and fs.exists(status.getPath().suffix("/_SUCCESS")):
            seqs.append(int(name.split("=", 1)[1]))
    return max(seqs)


def current(spark: SparkSession, log_path: str, key: str, schema: str | None = None) -> DataFrame | None:
    """The latest rows per key (all copies of that latest write), without the sequence column."""
    if last_seq(spark, log_path) < 0:
        return None
    log = spark.read.parquet(log_path)
    newest = log.groupBy(key).agg(F.max(SEQ).alias("_newest"))
    latest = log.join(newest, key).filter(F.col(SEQ) == F.col("_newest")).drop(SEQ, "_newest")
    return latest


def compact(spark: SparkSession, log_path: str, key: str, output: str) -> DataFrame:
    """Materialise the current table of a log at `output`."""
    cur = current(spark, log_path, key)
    cur.write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)
