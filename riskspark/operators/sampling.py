"""Seeded, partitioning-independent splits, folds and samples of applicants.

Applicants are ordered within their label by a seeded 64-bit hash of the key
(ties broken by the key), which depends only on seed and data. Ranks over
that order come from `riskspark.operators.ordering.cumulative`, so no label
is ranked in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskspark.operators.ordering import cumulative

KEY = "SK_ID_CURR"
LABEL = "TARGET"


def seeded_hash(seed: int, key: str = KEY) -> Column:
    return F.xxhash64(F.lit(int(seed)), F.col(key))


def applicants(df: DataFrame) -> DataFrame:
    """Distinct (SK_ID_CURR, TARGET); copies of an application share both."""
    return df.select(KEY, F.col(LABEL).cast("byte").alias(LABEL)).dropDuplicates([KEY])


def _label_ranks(people: DataFrame, seed: int) -> DataFrame:
    return cumulative(people, [seeded_hash(seed), F.col(KEY)], partition=[LABEL])


def stratified_split(people: DataFrame, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """(SK_ID_CURR, TARGET, is_test): exactly floor(test_fraction * n + 0.5) test applicants per label."""
    ranked = _label_ranks(people, seed)
    sizes = {r[LABEL]: r["n"] for r in people.groupBy(LABEL).agg(F.count(F.lit(1)).alias("n")).collect()}
    cut = F.lit(None).cast("long")
    for label, n in sizes.items():
        cut = F.when(F.col(LABEL) == label, F.lit(int(test_fraction * n + 0.5))).otherwise(cut)
    return ranked.select(KEY, LABEL, (F.col("_pos") <= cut).alias("is_test"))


def stratified_folds(people: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """(SK_ID_CURR, TARGET, fold): fold sizes per label differ by at most one."""
    ranked = _label_ranks(people, seed)
    return ranked.select(KEY, LABEL, ((F.col("_pos") - 1) % k).cast("int").alias("fold"))


def sample_applicants(df: DataFrame, n: int | None = 1000, seed: int = 42) -> DataFrame:
    """One row per each of min(n, applicants) seeded-chosen applicants, with all columns of `df`."""
    per_applicant = df.dropDuplicates([KEY])
    if n is None:
        return per_applicant
    # Top-n by hash is a bounded ordered take (at most n rows per task, then n overall).
    chosen = per_applicant.select(KEY, seeded_hash(seed).alias("_h")).orderBy("_h", KEY).limit(n).select(KEY)
    return per_applicant.join(chosen, KEY, "left_semi")


def class_weights(df: DataFrame) -> DataFrame:
    """(TARGET, count, weight): the rarer class weighs count(commoner) / count(rarer), the commoner 1."""
    counts = df.groupBy(F.col(LABEL).cast("byte").alias(LABEL)).agg(F.count(F.lit(1)).alias("count"))
    rows = counts.collect()
    top = max((r["count"] for r in rows), default=0)
    weights = [(r[LABEL], r["count"], float(top) / r["count"]) for r in rows]
    return df.sparkSession.createDataFrame(weights, "TARGET tinyint, count bigint, weight double")
