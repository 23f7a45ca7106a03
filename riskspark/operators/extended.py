"""Opt-in features documented for the feature table beyond its 85 default columns.

They leave the default columns alone and join onto the feature table by
SK_ID_CURR. Each is one keyed aggregation (plus, for limit changes, a window
per card), with map-side partial aggregation for hot applicants.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskspark.operators.rollups import card_measures, installment_measures

KEY = "SK_ID_CURR"

# Documented feature names and the default rollup columns they stand for.
DOCUMENTED_ALIASES = {
    "bureau_avg_days_overdue": "bureau_mean_CREDIT_DAY_OVERDUE",
    "bureau_credit_prolong_count": "bureau_sum_CNT_CREDIT_PROLONG",
    "prev_app_max_credit": "prev_app_max_AMT_CREDIT",
    "prev_app_total_credit": "prev_app_sum_AMT_CREDIT",
    "cc_min_payment_ratio": "cc_mean_payment_ratio",
    "installments_payment_volatility": "installments_std_AMT_PAYMENT",
}

# (source table, column) pairs whose values are counted per applicant.
DISTRIBUTION_COLUMNS = [
    ("bureau", "CREDIT_TYPE"),
    ("bureau", "CREDIT_ACTIVE"),
    ("previous_application", "NAME_CONTRACT_TYPE"),
    ("credit_card_balance", "NAME_CONTRACT_STATUS"),
]

# Bureau month statuses: C closed, X unknown, 0 no delay, 1..5 growing delay buckets.
BUREAU_STATUSES = ["C", "X", "0", "1", "2", "3", "4", "5"]


def documented_aliases(features: DataFrame) -> DataFrame:
    """Documented names as copies of computed rollup values, one row per applicant."""
    per_applicant = features.dropDuplicates([KEY])
    return per_applicant.select(KEY, *[F.col(src).alias(alias) for alias, src in DOCUMENTED_ALIASES.items()])


def category_distribution(tables: dict[str, DataFrame]) -> DataFrame:
    """Per applicant, table, column and value: count and share of the applicant's rows in that table."""
    parts = []
    for table, column in DISTRIBUTION_COLUMNS:
        df = tables.get(table)
        if df is None or column not in df.columns:
            continue
        counted = df.groupBy(KEY, F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("count"))
        # One row per (applicant, value): the window holds an applicant's distinct values only.
        share = F.col("count") / F.sum("count").over(Window.partitionBy(KEY))
        parts.append(counted.select(KEY, F.lit(table).alias("source_table"), F.lit(column).alias("column_name"),
                                    "value", "count", share.alias("share")))
    return reduce(lambda a, b: a.unionByName(b), parts)


def category_preference(previous: DataFrame) -> DataFrame:
    """Most frequent payment type and sales channel per applicant; ties go to the lowest value."""
    return previous.groupBy(KEY).agg(
        F.mode("NAME_PAYMENT_TYPE", deterministic=True).alias("prev_app_preferred_payment_type"),
        F.mode("CHANNEL_TYPE", deterministic=True).alias("prev_app_preferred_channel"),
    )


def application_recency(previous: DataFrame) -> DataFrame:
    """Days since the latest earlier decision: -max(DAYS_DECISION)."""
    return previous.groupBy(KEY).agg((-F.max("DAYS_DECISION")).cast("long").alias("prev_app_recent_application"))


def _timing_columns() -> list:
    share = lambda cond: F.avg(cond.cast("double"))
    return [
        share(F.col("days_late") <= 0).alias("installments_on_time_ratio"),
        share(F.col("days_late") < 0).alias("installments_early_ratio"),
        share(F.col("AMT_PAYMENT") > F.col("AMT_INSTALMENT")).alias("installments_overpayment_ratio"),
    ]


def _seasonality_columns() -> list:
    quarter = F.floor(F.pmod(F.col("DAYS_ENTRY_PAYMENT"), F.lit(365)) * 4 / 365)
    total = F.sum("AMT_PAYMENT")
    cols = []
    for q in range(4):
        paid = F.sum(F.when(quarter == q, F.col("AMT_PAYMENT")).otherwise(F.lit(0.0)))
        cols.append(F.when(total != 0, paid / total).otherwise(F.lit(0.0)).alias(f"installments_paid_share_q{q}"))
    return cols


def payment_timing(installments: DataFrame) -> DataFrame:
    """Shares of payments on time (days_late <= 0), early (< 0) and above the amount due."""
    return installment_measures(installments).groupBy(KEY).agg(*_timing_columns())


def payment_seasonality(installments: DataFrame) -> DataFrame:
    """Share of the amount paid in each quarter of the year, counted from the application day."""
    return installments.groupBy(KEY).agg(*_seasonality_columns())


def payment_timing_and_seasonality(installments: DataFrame) -> DataFrame:
    """Both instalment extras from one scan and one shuffle of the largest table."""
    return installment_measures(installments).groupBy(KEY).agg(*_timing_columns(), *_seasonality_columns())


def card_volatility(cards: DataFrame) -> DataFrame:
    """Sample deviation of monthly drawings (0 for one month) and share of months past due."""
    m = card_measures(cards)
    return m.groupBy(KEY).agg(
        F.coalesce(F.stddev_samp("total_drawings"), F.lit(0.0)).alias("cc_spending_volatility"),
        F.avg((F.col("SK_DPD") > 0).cast("double")).alias("cc_dpd_frequency"),
    )


def credit_limit_changes(cards: DataFrame) -> DataFrame:
    """Limit rises, cuts and net change per applicant, month over month within each card.

    The window runs per card, so an applicant with many cards spreads over
    many tasks; the net change telescopes to last minus first month.
    """
    per_card = Window.partitionBy(KEY, "SK_ID_PREV").orderBy("MONTHS_BALANCE")
    step = F.col("AMT_CREDIT_LIMIT_ACTUAL") - F.lag("AMT_CREDIT_LIMIT_ACTUAL").over(per_card)
    steps = cards.select(KEY, step.alias("step"))
    return steps.groupBy(KEY).agg(
        F.count_if(F.col("step") > 0).alias("cc_limit_increases"),
        F.count_if(F.col("step") < 0).alias("cc_limit_decreases"),
        F.coalesce(F.sum("step"), F.lit(0.0)).cast("double").alias("cc_limit_net_change"),
    )


def bureau_balance_features(bureau_balance: DataFrame, bureau: DataFrame) -> DataFrame:
    """Months on file and months per status, per applicant, via each credit's bureau row."""
    per_credit = bureau_balance.groupBy("SK_ID_BUREAU").agg(
        F.count(F.lit(1)).alias("months"),
        *[F.count_if(F.col("STATUS") == s).alias(f"s_{s}") for s in BUREAU_STATUSES],
    )
    owners = bureau.select("SK_ID_BUREAU", KEY).dropDuplicates(["SK_ID_BUREAU"])
    joined = per_credit.join(owners, "SK_ID_BUREAU", "inner")
    return joined.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("bb_credits_with_history"),
        F.sum("months").cast("long").alias("bb_months"),
        *[F.sum(f"s_{s}").cast("long").alias(f"bb_months_status_{s}") for s in BUREAU_STATUSES],
    )


def _safe_name(text: str) -> str:
    return re.sub(r"[^0-9A-Za-z]+", "_", text).strip("_") or "blank"


def category_shares_wide(distribution: DataFrame) -> DataFrame:
    """Category shares as one column per (column, value), for joining onto the feature table."""
    named = distribution.select(
        KEY, F.concat(F.lit("share_"), F.col("column_name"), F.lit("_"), F.col("value")).alias("name"), "share")
    values = [r["name"] for r in named.select("name").distinct().orderBy("name").collect()]
    wide = named.groupBy(KEY).pivot("name", values).agg(F.first("share"))
    # Column names resolve case-insensitively, so names differing only in case get a suffix.
    taken: set[str] = {KEY.lower()}
    names = [KEY]
    for v in values:
        base = _safe_name(v)
        n, i = base, 1
        while n.lower() in taken:
            i += 1
            n = f"{base}_{i}"
        taken.add(n.lower())
        names.append(n)
    return wide.toDF(*names)


def months_before(days):
    """Whole 30-day months before the application day: days -1..-30 are month 1, day 0 is month 0."""
    return F.ceil(-days / F.lit(30.0)).cast("long")


def history_timeline(bureau: DataFrame, cards: DataFrame, installments: DataFrame) -> DataFrame:
    """Per applicant and month before the application: bureau credits opened, card months past due and
    late instalment payments (0 where a table has nothing that month).

    Each table is counted per (applicant, month) with partial aggregation, and the three counts are
    outer-joined on that pair, so no applicant's history is gathered in one task.
    """
    opened = bureau.groupBy(KEY, months_before(F.col("DAYS_CREDIT")).alias("month_before")).agg(
        F.count(F.lit(1)).alias("bureau_credits_opened"))
    past_due = cards.groupBy(KEY, (-F.col("MONTHS_BALANCE")).cast("long").alias("month_before")).agg(
        F.count_if(F.col("SK_DPD") > 0).alias("card_months_past_due"))
    late = installment_measures(installments).groupBy(
        KEY, months_before(F.col("DAYS_INSTALMENT")).alias("month_before")).agg(
        F.count_if(F.col("days_late") > 0).alias("late_payments"))
    joined = opened.join(past_due, [KEY, "month_before"], "full").join(late, [KEY, "month_before"], "full")
    return joined.fillna(0, subset=["bureau_credits_opened", "card_months_past_due", "late_payments"])
