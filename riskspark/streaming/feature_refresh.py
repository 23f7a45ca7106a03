"""Keeping the whole applicant feature table current as history streams in.

The table starts as the applications with empty history. Each of the four
rolled-up history tables is a streaming rollup (see `rollup_stream`) whose
micro-batches report the applicants they changed. For those applicants
only, the feature row is recomputed from the cleaned application and the
current rollups of all four tables, and appended to the feature table's
change log; rows of other applicants are never rewritten. The merge runs on
the driver under a lock, so the four streams may deliver in any interleaving
and each merge sees every earlier one.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession

from riskspark.operators.cleaning import CleaningFit, apply_cleaning
from riskspark.operators.feature_table import ROLLUPS, check_spine, join_features
from riskspark.sources.schemas import declared_schema
from riskspark.sources.tables import load_table, path_exists
from riskspark.streaming import change_log
from riskspark.streaming.rollup_stream import read_table_stream, start_rollup_stream

KEY = "SK_ID_CURR"


def _empty_rollup(spark: SparkSession, table: str, fit: CleaningFit | None) -> DataFrame:
    empty = spark.createDataFrame([], declared_schema(table))
    return ROLLUPS[table](apply_cleaning(table, empty, fit))


def refresh_feature_table(spark: SparkSession, folder: str, output: str, fits: dict[str, CleaningFit],
                          files_per_batch: int | None = None) -> DataFrame:
    """Run the four history streams over what is available in `folder` and return the current feature table.

    `fits` holds the fill values fitted once on the full application_train
    and previous_application. Running again resumes every stream from its
    checkpoint.
    """
    apps = apply_cleaning("application_train", load_table(spark, folder, "application_train"),
                          fits.get("application_train"))
    check_spine(apps)
    base_path = f"{output}/base"
    if not path_exists(spark, f"{base_path}/_SUCCESS"):
        empty = {t: _empty_rollup(spark, t, fits.get(t)) for t in ROLLUPS}
        join_features(apps, empty).write.mode("overwrite").parquet(base_path)
    base = spark.read.parquet(base_path)
    columns = base.columns
    feature_log = f"{output}/features"
    lock = threading.Lock()
    state = {"seq": change_log.last_seq(spark, feature_log) + 1}

    def merge(changed: DataFrame, _batch_id: int) -> None:
        with lock:
            keys = changed.select(KEY).distinct().persist()
            rollups = {}
            for t in ROLLUPS:
                cur = change_log.current(spark, f"{output}/{t}/log", KEY)
                rollups[t] = (cur if cur is not None else _empty_rollup(spark, t, fits.get(t))).join(
                    keys, KEY, "left_semi")
            touched = apps.join(keys, KEY, "left_semi")
            rows = join_features(touched, rollups).select(*columns)
            change_log.append_changes(rows, feature_log, state["seq"])
            state["seq"] += 1
            keys.unpersist()

    queries = []
    for table, rollup in ROLLUPS.items():
        source = read_table_stream(spark, folder, table, files_per_batch)
        queries.append(start_rollup_stream(source, table, rollup, f"{output}/{table}/log",
                                           f"{output}/{table}/checkpoint", fits.get(table), on_batch=merge))
    for q in queries:
        q.awaitTermination()
    return current_feature_table(spark, output)


def current_feature_table(spark: SparkSession, output: str) -> DataFrame:
    """Base rows of untouched applicants plus the latest recomputed rows of touched ones."""
    base = spark.read.parquet(f"{output}/base")
    updated = change_log.current(spark, f"{output}/features", KEY)
    if updated is None:
        return base
    return base.join(updated.select(KEY).distinct(), KEY, "left_anti").unionByName(updated.select(*base.columns))
