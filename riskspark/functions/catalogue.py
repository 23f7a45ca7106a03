"""The feature catalogue: documented feature names in five groups.

A feature belongs to the first group whose list holds its exact name (case
matters); anything else is ``unknown``. The catalogue is a fixed, small
dimension table, so tagging is a broadcast join of bounded size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

UNKNOWN_GROUP = "unknown"

# Catalogued feature names per group, in catalogue order.
FEATURE_CATALOGUE: dict[str, list[str]] = {
    "application": [
        "AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY", "AMT_GOODS_PRICE", "CODE_GENDER", "NAME_EDUCATION_TYPE",
        "NAME_FAMILY_STATUS", "NAME_INCOME_TYPE", "OCCUPATION_TYPE", "CNT_CHILDREN", "CNT_FAM_MEMBERS",
        "DAYS_BIRTH", "DAYS_EMPLOYED", "DAYS_ID_PUBLISH", "DAYS_REGISTRATION", "EXT_SOURCE_1", "EXT_SOURCE_2",
        "EXT_SOURCE_3",
    ],
    "bureau": [
        "bureau_credit_count", "bureau_avg_credit_amount", "bureau_max_overdue_amount",
        "bureau_credit_utilization_ratio", "bureau_active_credit_count", "bureau_closed_credit_count",
        "bureau_avg_days_credit", "bureau_total_debt",
    ],
    "previous_applications": [
        "prev_app_count", "prev_app_avg_credit", "prev_app_approval_rate", "prev_app_avg_annuity",
        "prev_app_avg_goods_price", "prev_app_refused_count", "prev_app_approved_count", "prev_app_avg_days_decision",
    ],
    "installments": [
        "installments_count", "installments_payment_ratio", "installments_late_payment_count",
        "installments_avg_payment_amount", "installments_avg_instalment_amount", "installments_payment_consistency",
        "installments_avg_days_late", "installments_total_paid",
    ],
    "credit_card": [
        "cc_balance_count", "cc_avg_balance_utilization", "cc_payment_behavior_score", "cc_avg_balance",
        "cc_avg_credit_limit", "cc_avg_payment_amount", "cc_total_drawings", "cc_avg_drawings_atm",
        "cc_avg_drawings_pos", "cc_payment_consistency", "cc_avg_dpd", "cc_max_dpd", "cc_active_months",
    ],
}


def catalogued_names() -> list[str]:
    """Every catalogued name once, in catalogue order."""
    seen: dict[str, None] = {}
    for names in FEATURE_CATALOGUE.values():
        for n in names:
            seen.setdefault(n, None)
    return list(seen)


def feature_group(name: str) -> str:
    for group, names in FEATURE_CATALOGUE.items():
        if name in names:
            return group
    return UNKNOWN_GROUP


def catalogue_frame(spark: SparkSession) -> DataFrame:
    """(feature, feature_group): the first group of each catalogued name."""
    rows = [(n, feature_group(n)) for n in catalogued_names()]
    return spark.createDataFrame(rows, "feature string, feature_group string")


def tag_groups(df: DataFrame, feature_col: str = "feature") -> DataFrame:
    """Adds feature_group (``unknown`` when uncatalogued) by a broadcast join to the fixed catalogue."""
    cat = F.broadcast(catalogue_frame(df.sparkSession).withColumnRenamed("feature", "_cat_feature"))
    joined = df.join(cat, df[feature_col] == cat["_cat_feature"], "left").drop("_cat_feature")
    return joined.withColumn("feature_group", F.coalesce(F.col("feature_group"), F.lit(UNKNOWN_GROUP)))
