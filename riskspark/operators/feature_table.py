"""The per-applicant feature table: cleaned applications left-joined to four rollups.

Every rollup comes out of an aggregation keyed by SK_ID_CURR, so it is
already hash-partitioned on the join key; the applications are shuffled once
and each left join reuses that partitioning (AQE turns a join into a
broadcast only where the runtime size of a rollup is small). Joins are 1:1
per applicant, so a hot applicant in a history table cannot skew them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskspark.functions.catalogue import FEATURE_CATALOGUE
from riskspark.operators.rollups import (
    bureau_features,
    credit_card_features,
    installments_features,
    previous_application_features,
)

KEY = "SK_ID_CURR"
LABEL = "TARGET"

ROLLUPS = {
    "bureau": bureau_features,
    "previous_application": previous_application_features,
    "installments_payments": installments_features,
    "credit_card_balance": credit_card_features,
}

# Catalogue group standing in for a history table that was not delivered.
ABSENT_GROUP = {
    "previous_application": "previous_applications",
    "installments_payments": "installments",
    "credit_card_balance": "credit_card",
}
# Whole-number columns among the catalogued defaults; the rest are real numbers.
_INTEGRAL_DEFAULTS = {
    "prev_app_count", "prev_app_approved_count", "prev_app_refused_count",
    "installments_count", "installments_late_payment_count",
    "cc_balance_count", "cc_max_dpd", "cc_active_months",
}
# Defaults that are 1.0 rather than 0 when the card table is absent.
_ONE_DEFAULTS = {"cc_payment_consistency", "cc_payment_behavior_score"}


def absent_source_defaults(table: str) -> dict[str, Column]:
    """Constant catalogued columns for a history table that is absent or empty."""
    group = ABSENT_GROUP.get(table)
    if group is None:
        raise ValueError(f"the feature table cannot be built without {table}")
    out = {}
    for name in FEATURE_CATALOGUE[group]:
        if name in _INTEGRAL_DEFAULTS:
            out[name] = F.lit(0).cast("long")
        else:
            out[name] = F.lit(1.0 if name in _ONE_DEFAULTS else 0.0)
    return out


def check_spine(applications: DataFrame) -> None:
    if KEY not in applications.columns:
        raise ValueError(f"applications have no {KEY} column")
    if applications.isEmpty():
        raise ValueError("applications are empty")


def join_features(applications: DataFrame, rollups: dict[str, DataFrame | None]) -> DataFrame:
    """Left-join rollups (or defaults for absent ones) onto cleaned applications and fill gaps with 0."""
    out = applications
    added: list[str] = []
    for table in ROLLUPS:
        rolled = rollups.get(table)
        if rolled is None:
            defaults = absent_source_defaults(table)
            out = out.withColumns(defaults)
            continue
        out = out.join(rolled, on=KEY, how="left")
        added += [c for c in rolled.columns if c != KEY]
    numeric = [c for c in added if dict(out.dtypes)[c] != "string"]
    return out.fillna(0, subset=numeric)


def build_features(cleaned: dict[str, DataFrame], spine: str = "application_train") -> DataFrame:
    """Feature table over cleaned tables; an absent or empty history table gets catalogued defaults."""
    applications = cleaned[spine]
    check_spine(applications)
    rollups: dict[str, DataFrame | None] = {}
    for table, rollup in ROLLUPS.items():
        df = cleaned.get(table)
        if df is None or df.isEmpty():
            if table == "bureau":
                raise ValueError("the feature table cannot be built without bureau")
            rollups[table] = None
        else:
            rollups[table] = rollup(df)
    return join_features(applications, rollups)
