"""Default rates that hold true for the scores of a class-weighted model.

The calibration never falls with the score and fits the outcomes of held-out
applicants best (isotonic regression). It consists of blocks of scores with
the held-out applicants and defaults in each.
"""

from __future__ import annotations

from itertools import groupby

from pyspark.ml.feature import Bucketizer
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_blocks(scored: DataFrame) -> DataFrame:
    """(block, from_probability, block_applications, block_defaults) fitted on rows of (label, probability)."""
    rows = scored.select(F.col("label").cast("double").alias("label"), "probability")
    fitted = IsotonicRegression(featuresCol="probability").fit(rows)
    levels = groupby(zip(fitted.predictions.toArray().tolist(), fitted.boundaries.toArray().tolist()), key=lambda p: p[0])
    starts = [next(points)[1] for _, points in levels]
    counts = in_blocks(rows, starts).groupBy("block").agg(
        F.min("probability").alias("from_probability"), F.count(F.lit(1)).alias("block_applications"),
        F.sum("label").cast("bigint").alias("block_defaults"))
    return counts


def in_blocks(rows: DataFrame, starts: list[float]) -> DataFrame:
    """`rows` with the number of the block that their probability belongs to; those below all blocks belong to the first."""
    splits = [float("-inf"), *starts[1:], float("inf")]
    if len(splits) == 2:
        return rows.withColumn("block", F.lit(0))
    return Bucketizer(splits=splits, inputCol="probability", outputCol="_block").transform(rows).withColumn(
        "block", F.col("_block").cast("int")).drop("_block")


def calibrate(scored: DataFrame, blocks: DataFrame) -> DataFrame:
    """`scored` with the held-out applications and defaults of each row's block and their default rate."""
    starts = [r["from_probability"] for r in blocks.orderBy("block").select("from_probability").collect()]
    return in_blocks(scored, starts).join(blocks.drop("from_probability"), "block").drop("block").withColumn(
        "default_rate", F.col("block_defaults") / F.col("block_applications"))
