"""Evaluation reports over a stand-in default score.

Before a model exists, ``1 - EXT_SOURCE_2`` (an external score where high
means safe) serves as a default probability; every report here works the
same on model probabilities, see `riskspark.plans.modelling`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.functions.columns import band_advice, format_currency, format_percentage, risk_band
from riskspark.operators import metrics
from riskspark.plans.features import cleaned
from riskspark.sources.tables import load_table


def external_score(spark: SparkSession, folder: str, labelled_only: bool = True) -> DataFrame:
    """(SK_ID_CURR, label, score) with score = 1 - EXT_SOURCE_2, rows as delivered.

    Rows with a missing EXT_SOURCE_2 (NULL or NaN) and, when `labelled_only`,
    labels other than 0 and 1 are left out.
    """
    apps = load_table(spark, folder, "application_train")
    ext = F.col("EXT_SOURCE_2")
    rows = apps.filter(ext.isNotNull() & ~F.isnan(ext))
    if labelled_only:
        rows = rows.filter(F.col("TARGET").isin(0, 1))
    return rows.select("SK_ID_CURR", F.col("TARGET").alias("label"), (F.lit(1.0) - ext).alias("score"))


def roc_auc_report(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.roc_auc(external_score(spark, folder))


def roc_curve_report(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.roc_curve(external_score(spark, folder))


def confusion_matrix_report(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.confusion_matrix(external_score(spark, folder))


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.classification_report(external_score(spark, folder))


def risk_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Every application as delivered with its stand-in probability, band and advice."""
    apps = load_table(spark, folder, "application_train")
    ext = F.col("EXT_SOURCE_2")
    p = F.when(ext.isNotNull() & ~F.isnan(ext), F.lit(1.0) - ext)
    return apps.select("SK_ID_CURR", p.alias("probability")).select(
        "SK_ID_CURR", "probability", risk_band(F.col("probability")).alias("risk")
    ).withColumn("advice", band_advice(F.col("risk")))


def risk_distribution_report(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.risk_distribution(external_score(spark, folder))


def band_default_rates_report(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.band_default_rates(external_score(spark, folder))


def band_examples_report(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.band_examples(external_score(spark, folder))


def formatted_application_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Income, credit and annuity as dollar text and the annuity-to-income ratio as a percentage."""
    apps = cleaned(spark, folder, "application_train")
    ratio = F.when(F.col("AMT_INCOME_TOTAL") != 0, F.col("AMT_ANNUITY") / F.col("AMT_INCOME_TOTAL"))
    return apps.select(
        "SK_ID_CURR",
        format_currency(F.col("AMT_INCOME_TOTAL")).alias("income_text"),
        format_currency(F.col("AMT_CREDIT")).alias("credit_text"),
        format_currency(F.col("AMT_ANNUITY")).alias("annuity_text"),
        format_percentage(ratio).alias("annuity_ratio_text"),
    )
