"""Per-applicant rollups kept current while history rows arrive as a stream.

The streaming query applies the same cleaning projection and the same
`groupBy(SK_ID_CURR).agg(...)` as the batch rollup. Spark keeps each
applicant's aggregation buffers (counts, sums, deviations) in its
checkpointed state store, so every delivered row counts exactly once, in
any arrival order, across restarts. In update mode each micro-batch emits
the full current rollup of the applicants it touched, which is appended to
a change log (see `change_log`), keyed by the micro-batch id.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession

from riskspark.operators.cleaning import CleaningFit, apply_cleaning
from riskspark.sources.schemas import declared_schema
from riskspark.sources.tables import table_path
from riskspark.streaming import change_log

KEY = "SK_ID_CURR"

STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_backed_state(spark: SparkSession) -> None:
    """Keep per-applicant aggregation state in RocksDB (on local disk, checkpointed) unless the session
    already chose a state store; the in-memory default would hold every applicant's buffers on the heap."""
    current = spark.conf.get(STATE_STORE_CONF, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_STORE_CONF, ROCKSDB_STATE_STORE)


def read_table_stream(spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the files of `table` in `folder` (a file or a directory of files) with its declared schema."""
    path = table_path(spark, folder, table)
    if path is None:
        raise FileNotFoundError(f"table {table} not found in {folder}")
    reader = spark.readStream.schema(declared_schema(table))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    fs_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = fs_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(fs_path).isDirectory():
        return reader.parquet(path)
    # A single file: watch its folder for that file name.
    return reader.option("pathGlobFilter", fs_path.getName()).parquet(str(fs_path.getParent()))


def start_rollup_stream(
    source: DataFrame,
    table: str,
    rollup: Callable[[DataFrame], DataFrame],
    log_path: str,
    checkpoint: str,
    fit: CleaningFit | None = None,
    on_batch: Callable[[DataFrame, int], None] | None = None,
    available_now: bool = True,
):
    """Start the streaming rollup of `source`; returns the StreamingQuery.

    Each micro-batch's updated applicant rows are appended to the change log
    at `log_path` under the batch id; `on_batch` then runs with the same rows.
    """

    def upsert(changed: DataFrame, batch_id: int) -> None:
        change_log.append_changes(changed, log_path, batch_id)
        if on_batch is not None:
            on_batch(changed, batch_id)

    use_disk_backed_state(source.sparkSession)
    rolled = rollup(apply_cleaning(table, source, fit))
    writer = (rolled.writeStream.outputMode("update").foreachBatch(upsert)
              .option("checkpointLocation", checkpoint).queryName(f"rollup_{table}_{abs(hash(log_path)) % 10**8}"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_rollup_stream(spark: SparkSession, folder: str, table: str, rollup: Callable[[DataFrame], DataFrame],
                      output: str, files_per_batch: int | None = None) -> DataFrame:
    """Process every row available in `folder` for `table` and return the current rollup table.

    `output` holds the change log (``log``) and the stream checkpoint
    (``checkpoint``); running again resumes where the last run stopped.
    """
    source = read_table_stream(spark, folder, table, files_per_batch)
    query = start_rollup_stream(source, table, rollup, f"{output}/log", f"{output}/checkpoint")
    query.awaitTermination()
    return change_log.current(spark, f"{output}/log", KEY)
