"""Jobs for the opt-in documented features and the extended feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.operators import extended
from riskspark.plans.features import cleaned, feature_table_written


def documented_aliases(spark: SparkSession, folder: str) -> DataFrame:
    return extended.documented_aliases(feature_table_written(spark, folder))


def category_distribution(spark: SparkSession, folder: str) -> DataFrame:
    tables = {t: cleaned(spark, folder, t) for t in ("bureau", "previous_application", "credit_card_balance")}
    return extended.category_distribution(tables)


def category_preference(spark: SparkSession, folder: str) -> DataFrame:
    return extended.category_preference(cleaned(spark, folder, "previous_application"))


def application_recency(spark: SparkSession, folder: str) -> DataFrame:
    return extended.application_recency(cleaned(spark, folder, "previous_application"))


def payment_timing(spark: SparkSession, folder: str) -> DataFrame:
    return extended.payment_timing(cleaned(spark, folder, "installments_payments"))


def payment_seasonality(spark: SparkSession, folder: str) -> DataFrame:
    return extended.payment_seasonality(cleaned(spark, folder, "installments_payments"))


def card_volatility(spark: SparkSession, folder: str) -> DataFrame:
    return extended.card_volatility(cleaned(spark, folder, "credit_card_balance"))


def credit_limit_changes(spark: SparkSession, folder: str) -> DataFrame:
    return extended.credit_limit_changes(cleaned(spark, folder, "credit_card_balance"))


def bureau_balance_features(spark: SparkSession, folder: str) -> DataFrame:
    return extended.bureau_balance_features(cleaned(spark, folder, "bureau_balance"), cleaned(spark, folder, "bureau"))


def applicant_history_timeline(spark: SparkSession, folder: str) -> DataFrame:
    return extended.history_timeline(cleaned(spark, folder, "bureau"), cleaned(spark, folder, "credit_card_balance"),
                                     cleaned(spark, folder, "installments_payments"))


def extended_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """The feature table with every opt-in feature joined on; applicants without that history get 0."""
    ft = feature_table_written(spark, folder)
    # Aliases are copies of columns already on each row, so they need no join.
    with_aliases = ft.withColumns({alias: F.col(src) for alias, src in extended.DOCUMENTED_ALIASES.items()})
    parts = [
        extended.category_shares_wide(category_distribution(spark, folder)),
        category_preference(spark, folder),
        application_recency(spark, folder),
        extended.payment_timing_and_seasonality(cleaned(spark, folder, "installments_payments")),
        card_volatility(spark, folder),
        credit_limit_changes(spark, folder),
        bureau_balance_features(spark, folder),
    ]
    out = with_aliases
    added = []
    for p in parts:
        out = out.join(p, "SK_ID_CURR", "left")
        added += [c for c in p.columns if c != "SK_ID_CURR"]
    types = dict(out.dtypes)
    out = out.fillna(0, subset=[c for c in added if types[c] != "string"])
    return out.fillna("Unknown", subset=[c for c in added if types[c] == "string"])
