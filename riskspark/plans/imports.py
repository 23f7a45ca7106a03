"""Import of delivered CSV files into typed Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.functions.columns import is_missing
from riskspark.session import work_path
from riskspark.sources.schemas import DATASET_TABLES
from riskspark.sources.tables import load_dataset


def column_totals(df: DataFrame, table: str) -> DataFrame:
    """Per column of `df`: table_name, column_name, row_count, missing_count, distinct_count and total (numbers only).

    Values are counted once per column and value before columns are summed up, so a
    common value takes one row per task. Numbers are compared as numbers, not as text. NaN is missing, and -0.0 is 0.0.
    """
    entries = []
    for i, field in enumerate(df.schema.fields):
        c, name = F.col(f"`{field.name}`"), field.dataType.typeName()
        present = F.when(~is_missing(c, field.dataType), c)
        kind = "string" if name == "string" else "long" if name in ("byte", "short", "integer", "long") else "double"
        entries.append(F.struct(F.lit(i).alias("position"), *(
            (present if k == kind else F.lit(None)).cast(k).alias(k) for k in ("string", "long", "double"))))
    values = df.select(F.explode(F.array(*entries)).alias("e")).groupBy("e.position", "e.string", "e.long", "e.double").agg(
        F.count(F.lit(1)).alias("rows"))
    missing = F.col("string").isNull() & F.col("long").isNull() & F.col("double").isNull()
    number = F.coalesce(F.col("long").cast("double"), F.col("double"))
    counted = values.groupBy("position").agg(
        F.sum("rows").alias("row_count"), F.sum(F.when(missing, F.col("rows"))).alias("missing_count"),
        F.count_if(~missing).alias("distinct_count"), F.sum(number * F.col("rows")).alias("total"))
    # An empty table still reports its columns.
    names = df.sparkSession.createDataFrame(list(enumerate(df.columns)), "position int, column_name string")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("row_count", "missing_count", "distinct_count")]
    return names.join(counted, "position", "left").select(F.lit(table).alias("table_name"), "column_name", *counts, "total")


def import_csv_dataset(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Reads the six tables of `folder`, writes them typed as Parquet under `output` and reports what each column holds.

    One error names every missing table; a file that can't be parsed fails the job and is named.
    """
    output = output or work_path(spark, "imported")
    reports = []
    for table, df in load_dataset(spark, folder, DATASET_TABLES).items():
        df.write.mode("overwrite").parquet(f"{output}/{table}.parquet")
        reports.append(column_totals(spark.read.parquet(f"{output}/{table}.parquet"), table))
    found = reports[0]
    for report in reports[1:]:
        found = found.unionByName(report)
    return found
