"""Per-applicant rollups of the four history tables.

Each rollup is one `groupBy(SK_ID_CURR).agg(...)` holding every statistic,
status count and derived ratio, so a history table is scanned once and
shuffled once. All statistics are algebraic (count, sum, mean, max, sample
deviation, conditional count), so Spark aggregates partially on the map side:
an applicant holding a third of a table still reaches the reducer as one
partial row per map task, and no salting is needed.

An aggregate spec lists `(input column, functions)` in output order. The
output of function ``fn`` on ``column`` is called ``{prefix}_{fn}_{column}``
unless the spec renames it. Inputs absent from the table are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskspark.functions.columns import safe_ratio

KEY = "SK_ID_CURR"


def _stat(fn: str, c: Column) -> Column:
    if fn == "count":
        return F.count(c)
    if fn == "mean":
        return F.avg(c)
    if fn == "sum":
        return F.sum(c)
    if fn == "max":
        return F.max(c)
    if fn == "std":
        # Sample deviation; one row has none and counts as 0.
        return F.coalesce(F.stddev_samp(c), F.lit(0.0))
    raise ValueError(fn)


def consistency(c: Column) -> Column:
    """1 / (1 + sample deviation), 1 for a single row."""
    return F.coalesce(F.lit(1.0) / (F.lit(1.0) + F.stddev_samp(c)), F.lit(1.0))


def spec_columns(df: DataFrame, prefix: str, spec, renames: dict[str, str]) -> list[Column]:
    cols = []
    for column, fns in spec:
        if column not in df.columns:
            continue
        for fn in fns:
            name = f"{prefix}_{fn}_{column}"
            cols.append(_stat(fn, F.col(column)).alias(renames.get(name, name)))
    return cols


def status_count(df: DataFrame, column: str, value: str, name: str) -> Column:
    """Rows whose `column` is exactly `value` (case-sensitive); 0 when the column is absent."""
    if column not in df.columns:
        return F.lit(0).cast("long").alias(name)
    return F.count_if(F.col(column) == F.lit(value)).alias(name)


# Statistics per bureau credit table input, in output order.
BUREAU_SPEC = [
    ("SK_ID_BUREAU", ["count"]),
    ("AMT_CREDIT_SUM", ["mean", "sum", "max"]),
    ("AMT_CREDIT_MAX_OVERDUE", ["max", "sum"]),
    ("AMT_CREDIT_SUM_DEBT", ["sum", "mean"]),
    ("AMT_CREDIT_SUM_LIMIT", ["sum", "mean"]),
    ("DAYS_CREDIT", ["mean"]),
    ("CREDIT_DAY_OVERDUE", ["max", "mean"]),
    ("CNT_CREDIT_PROLONG", ["sum", "mean"]),
]
BUREAU_RENAMES = {
    "bureau_count_SK_ID_BUREAU": "bureau_credit_count",
    "bureau_mean_AMT_CREDIT_SUM": "bureau_avg_credit_amount",
    "bureau_max_AMT_CREDIT_MAX_OVERDUE": "bureau_max_overdue_amount",
    "bureau_sum_AMT_CREDIT_SUM_DEBT": "bureau_total_debt",
    "bureau_mean_DAYS_CREDIT": "bureau_avg_days_credit",
}


def bureau_features(bureau: DataFrame) -> DataFrame:
    """18 credit-history features per applicant from cleaned bureau credits."""
    cols = spec_columns(bureau, "bureau", BUREAU_SPEC, BUREAU_RENAMES)
    if "AMT_CREDIT_SUM_DEBT" in bureau.columns and "AMT_CREDIT_SUM_LIMIT" in bureau.columns:
        cols.append(
            safe_ratio(F.sum("AMT_CREDIT_SUM_DEBT"), F.sum("AMT_CREDIT_SUM_LIMIT")).alias(
                "bureau_credit_utilization_ratio"
            )
        )
    cols += [
        status_count(bureau, "CREDIT_ACTIVE", "Active", "bureau_active_credit_count"),
        status_count(bureau, "CREDIT_ACTIVE", "Closed", "bureau_closed_credit_count"),
    ]
    return bureau.groupBy(KEY).agg(*cols)


# Statistics per earlier-application input, in output order.
PREVIOUS_SPEC = [
    ("SK_ID_PREV", ["count"]),
    ("AMT_CREDIT", ["mean", "sum", "max"]),
    ("AMT_ANNUITY", ["mean", "sum"]),
    ("AMT_APPLICATION", ["mean", "sum"]),
    ("AMT_GOODS_PRICE", ["mean", "sum"]),
    ("DAYS_DECISION", ["mean"]),
    ("CNT_PAYMENT", ["mean", "sum"]),
]
PREVIOUS_RENAMES = {
    "prev_app_count_SK_ID_PREV": "prev_app_count",
    "prev_app_mean_AMT_CREDIT": "prev_app_avg_credit",
    "prev_app_mean_AMT_ANNUITY": "prev_app_avg_annuity",
    "prev_app_mean_AMT_GOODS_PRICE": "prev_app_avg_goods_price",
    "prev_app_mean_DAYS_DECISION": "prev_app_avg_days_decision",
}


def previous_application_features(previous: DataFrame) -> DataFrame:
    """16 application-history features per applicant from cleaned earlier applications."""
    cols = spec_columns(previous, "prev_app", PREVIOUS_SPEC, PREVIOUS_RENAMES)
    approved = status_count(previous, "NAME_CONTRACT_STATUS", "Approved", "prev_app_approved_count")
    cols.append(approved)
    if "NAME_CONTRACT_STATUS" in previous.columns:
        rate = F.try_divide(F.count_if(F.col("NAME_CONTRACT_STATUS") == "Approved"), F.count(F.col("SK_ID_PREV")))
        cols.append(F.coalesce(rate.cast("double"), F.lit(0.0)).alias("prev_app_approval_rate"))
    cols.append(status_count(previous, "NAME_CONTRACT_STATUS", "Refused", "prev_app_refused_count"))
    return previous.groupBy(KEY).agg(*cols)


def installment_measures(installments: DataFrame) -> DataFrame:
    """Adds payment_ratio, days_late and is_late to cleaned instalment payments.

    Each measure is 0 (not late) when one of its amount inputs is absent.
    """
    cols = installments.columns
    has_amounts = "AMT_PAYMENT" in cols and "AMT_INSTALMENT" in cols
    has_days = "DAYS_ENTRY_PAYMENT" in cols and "DAYS_INSTALMENT" in cols
    ratio = safe_ratio(F.col("AMT_PAYMENT"), F.col("AMT_INSTALMENT")) if has_amounts else F.lit(0.0)
    late = (F.col("DAYS_ENTRY_PAYMENT") - F.col("DAYS_INSTALMENT")) if (has_amounts and has_days) else F.lit(0)
    return installments.withColumns(
        {"payment_ratio": ratio, "days_late": late.cast("long"), "is_late": late.cast("long") > 0}
    )


INSTALLMENTS_SPEC = [
    ("NUM_INSTALMENT_NUMBER", ["count"]),
    ("AMT_PAYMENT", ["mean", "sum", "std"]),
    ("AMT_INSTALMENT", ["mean", "sum"]),
    ("payment_ratio", ["mean"]),
]
INSTALLMENTS_RENAMES = {
    "installments_count_NUM_INSTALMENT_NUMBER": "installments_count",
    "installments_mean_AMT_PAYMENT": "installments_avg_payment_amount",
    "installments_sum_AMT_PAYMENT": "installments_total_paid",
    "installments_mean_AMT_INSTALMENT": "installments_avg_instalment_amount",
    "installments_mean_payment_ratio": "installments_payment_ratio",
}


def installments_features(installments: DataFrame) -> DataFrame:
    """11 repayment features per applicant from cleaned instalment payments."""
    m = installment_measures(installments)
    cols = spec_columns(m, "installments", INSTALLMENTS_SPEC, INSTALLMENTS_RENAMES)
    cols += [
        consistency(F.col("payment_ratio")).alias("installments_payment_consistency"),
        F.avg("days_late").alias("installments_avg_days_late"),
        F.max("days_late").alias("installments_max_days_late"),
        F.sum(F.col("is_late").cast("long")).alias("installments_late_payment_count"),
    ]
    return m.groupBy(KEY).agg(*cols)


def card_measures(cards: DataFrame) -> DataFrame:
    """Adds balance_utilization, payment_ratio, total_drawings and spending_ratio to cleaned card months."""
    cols = cards.columns

    def has(*names: str) -> bool:
        return all(n in cols for n in names)

    zero = F.lit(0.0)
    drawings = [F.coalesce(F.col(c), zero) for c in
                ("AMT_DRAWINGS_ATM_CURRENT", "AMT_DRAWINGS_POS_CURRENT", "AMT_DRAWINGS_OTHER_CURRENT") if c in cols]
    total = drawings[0] if drawings else zero
    for d in drawings[1:]:
        total = total + d
    limit = F.col("AMT_CREDIT_LIMIT_ACTUAL")
    return cards.withColumns({
        "balance_utilization": safe_ratio(F.col("AMT_BALANCE"), limit) if has("AMT_BALANCE", "AMT_CREDIT_LIMIT_ACTUAL") else zero,
        "payment_ratio": safe_ratio(F.col("AMT_PAYMENT_CURRENT"), F.col("AMT_INST_MIN_REGULARITY"))
        if has("AMT_PAYMENT_CURRENT", "AMT_INST_MIN_REGULARITY") else zero,
        "total_drawings": total.cast("double"),
        "spending_ratio": safe_ratio(total, limit) if has("AMT_CREDIT_LIMIT_ACTUAL") else zero,
    })


CARD_SPEC = [
    ("MONTHS_BALANCE", ["count"]),
    ("AMT_BALANCE", ["mean", "max", "std"]),
    ("AMT_CREDIT_LIMIT_ACTUAL", ["mean", "max"]),
    ("AMT_PAYMENT_CURRENT", ["mean", "sum", "std"]),
    ("AMT_PAYMENT_TOTAL_CURRENT", ["mean", "sum"]),
    ("AMT_DRAWINGS_ATM_CURRENT", ["mean", "sum"]),
    ("AMT_DRAWINGS_POS_CURRENT", ["mean", "sum"]),
    ("AMT_DRAWINGS_OTHER_CURRENT", ["mean", "sum"]),
    ("CNT_DRAWINGS_ATM_CURRENT", ["mean", "sum"]),
    ("CNT_DRAWINGS_POS_CURRENT", ["mean", "sum"]),
    ("SK_DPD", ["mean", "max", "sum"]),
    ("SK_DPD_DEF", ["mean", "max", "sum"]),
    ("balance_utilization", ["mean", "max", "std"]),
    ("payment_ratio", ["mean"]),
]
CARD_RENAMES = {
    "cc_count_MONTHS_BALANCE": "cc_active_months",
    "cc_mean_AMT_BALANCE": "cc_avg_balance",
    "cc_mean_AMT_CREDIT_LIMIT_ACTUAL": "cc_avg_credit_limit",
    "cc_mean_AMT_PAYMENT_CURRENT": "cc_avg_payment_amount",
    "cc_mean_AMT_DRAWINGS_ATM_CURRENT": "cc_avg_drawings_atm",
    "cc_mean_AMT_DRAWINGS_POS_CURRENT": "cc_avg_drawings_pos",
    "cc_mean_SK_DPD": "cc_avg_dpd",
    "cc_max_SK_DPD": "cc_max_dpd",
    "cc_mean_balance_utilization": "cc_avg_balance_utilization",
    "cc_sum_total_drawings": "cc_total_drawings",
}
CARD_TAIL_SPEC = [
    ("total_drawings", ["mean", "sum"]),
    ("spending_ratio", ["mean", "max"]),
]


def credit_card_features(cards: DataFrame) -> DataFrame:
    """40 card-usage features per applicant from cleaned card months."""
    m = card_measures(cards)
    cols = spec_columns(m, "cc", CARD_SPEC, CARD_RENAMES)
    payment_consistency = consistency(F.col("payment_ratio"))
    cols.append(payment_consistency.alias("cc_payment_consistency"))
    cols += spec_columns(m, "cc", CARD_TAIL_SPEC, CARD_RENAMES)
    dpd_penalty = F.lit(1.0) / (F.lit(1.0) + F.avg("SK_DPD")) if "SK_DPD" in m.columns else F.lit(1.0)
    cols.append((payment_consistency * dpd_penalty).alias("cc_payment_behavior_score"))
    cols += [
        status_count(m, "NAME_CONTRACT_STATUS", "Active", "cc_active_contracts"),
        status_count(m, "NAME_CONTRACT_STATUS", "Completed", "cc_completed_contracts"),
    ]
    counted = "MONTHS_BALANCE" if "MONTHS_BALANCE" in m.columns else KEY
    cols.append(F.count(F.col(counted)).alias("cc_balance_count"))
    return m.groupBy(KEY).agg(*cols)
