"""Data-quality reports over the delivered tables and the feature table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.operators import quality
from riskspark.plans.features import feature_table_written
from riskspark.sources.tables import load_table

DELIVERED = ("application_train", "application_test", "bureau", "bureau_balance", "previous_application",
             "installments_payments", "credit_card_balance")
DELIVERED_WITH_SCENARIOS = DELIVERED + ("applicant_scenarios",)

# Columns whose equal values promise identical rows, per table.
ALIKE_COLUMNS = {
    "application_train": ["SK_ID_CURR"],
    "application_test": ["SK_ID_CURR"],
    "bureau": ["SK_ID_BUREAU"],
    "bureau_balance": ["MONTHS_BALANCE", "SK_ID_BUREAU"],
    "credit_card_balance": ["MONTHS_BALANCE", "SK_ID_PREV"],
}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def validate_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Errors and warnings of every delivered table; a table is valid when it has no error row."""
    frames = []
    for t in DELIVERED:
        key = "SK_ID_BUREAU" if t == "bureau_balance" else "SK_ID_CURR"
        label = "TARGET" if t == "application_train" else None
        frames.append(quality.validate_table(load_table(spark, folder, t, as_delivered=True), t, key, label))
    return _union(frames)


def profile_tables(spark: SparkSession, folder: str) -> DataFrame:
    return _union([quality.profile_table(load_table(spark, folder, t, as_delivered=True), t) for t in DELIVERED_WITH_SCENARIOS])


def repeated_rows(spark: SparkSession, folder: str) -> DataFrame:
    return _union([quality.repeated_rows(load_table(spark, folder, t), t, ALIKE_COLUMNS.get(t, []))
                   for t in DELIVERED_WITH_SCENARIOS])


def approx_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _union([quality.approx_distinct(load_table(spark, folder, t), t) for t in DELIVERED_WITH_SCENARIOS])


def target_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count and share of each label, named by value: 0 'No Default', 1 'Default'."""
    apps = load_table(spark, folder, "application_train")
    counts = apps.groupBy(F.col("TARGET").cast("byte").alias("TARGET")).agg(F.count(F.lit(1)).alias("count"))
    total = apps.count()
    name = F.when(F.col("TARGET") == 0, "No Default").when(F.col("TARGET") == 1, "Default")
    return counts.select("TARGET", name.alias("label"), "count", (F.col("count") / F.lit(float(total))).alias("share"))


def dataset_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Records, features, default rate and missing cells of the feature table."""
    ft = feature_table_written(spark, folder)
    features = len([c for c in ft.columns if c not in ("SK_ID_CURR", "TARGET")])
    return ft.agg(
        F.count(F.lit(1)).alias("records"),
        F.lit(features).cast("long").alias("features"),
        F.avg("TARGET").alias("default_rate"),
        quality.missing_cells(ft).alias("missing_cells"),
    )


def feature_table_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.numeric_profile(feature_table_written(spark, folder))


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Population stability of every numeric model feature between training and scoring applications."""
    train = feature_table_written(spark, folder)
    score = feature_table_written(spark, folder, spine="application_test")
    numeric = [c for c, t in train.dtypes if t in ("bigint", "double") and c not in ("SK_ID_CURR", "TARGET")]
    return quality.population_stability(train, score, numeric)
