"""Running sums and ranks over a global order, without a single-task window.

A window with no partition (or one partition per label) runs in one task.
`cumulative` instead range-partitions the rows on the order, runs the window
inside each range in parallel, and adds the totals of all earlier ranges,
which are a handful of numbers per range collected as a tiny, bounded table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskspark.session import checkpoint_dir


def _range_count(df: DataFrame) -> int:
    return max(2, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8")))


def cumulative(
    df: DataFrame,
    order: list[Column],
    sums: list[str] = (),
    partition: list[str] = (),
    ranges: int | None = None,
    descending: bool = False,
) -> DataFrame:
    """Adds `_pos` (1-based position) and `cum_<c>` (inclusive running sum) per `partition` value in `order`
    (ascending, or descending when `descending`).

    `order` must be a total order of the rows within a partition value
    (break ties explicitly), so results do not depend on partitioning.
    """
    spark = df.sparkSession
    n = ranges or _range_count(df)
    keyed = df.withColumns({f"_o{i}": o for i, o in enumerate(order)})
    okeys = [F.col(f"_o{i}").desc() if descending else F.col(f"_o{i}").asc() for i in range(len(order))]
    pcols = [F.col(p) for p in partition]
    # Range bounds come from a sample, so two evaluations may cut differently; the ranged rows are
    # checkpointed once (to the shared checkpoint folder) so that offsets and positions agree and every
    # later use of the result sees the same order.
    checkpoint_dir(spark)
    ranged = keyed.repartitionByRange(n, *pcols, *okeys).withColumn("_range", F.spark_partition_id())
    ranged = ranged.checkpoint(eager=True)

    totals = ranged.groupBy(*partition, "_range").agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(c).alias(f"_t_{c}") for c in sums]
    )
    # One row per (partition value, range): bounded by ranges x partition values.
    before = Window.partitionBy(*partition).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *partition, "_range",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_pos0"),
        *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in sums],
    )
    offsets = spark.createDataFrame(offsets.collect(), offsets.schema)

    within = Window.partitionBy(*partition, "_range").orderBy(*okeys)
    running = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = ranged.join(F.broadcast(offsets), [*partition, "_range"], "left")
    out = out.withColumn("_pos", F.row_number().over(within) + F.col("_pos0"))
    for c in sums:
        out = out.withColumn(f"cum_{c}", F.sum(c).over(running) + F.col(f"_off_{c}"))
    drop = ["_range", "_pos0", *[f"_o{i}" for i in range(len(order))], *[f"_off_{c}" for c in sums]]
    return out.drop(*drop)
