"""Cleaning presets for the six credit tables.

A preset maps each column, by name and delivered type, to one rule:

- ``text``: missing becomes a token (``Unknown`` or ``X``); a numeric column
  under a text rule becomes plain decimal text;
- ``zero``: parse as a number, missing becomes 0;
- ``median``: parse as a number, missing becomes the column's exact median
  over all rows, or a fallback when the column has no value;
- ``flag``: text flags read exactly ``Y`` as 1 and anything else as 0;
  numeric flags follow ``zero``.

Integer outputs are truncated toward zero after the fill. Fitting a preset
(`fit_cleaning`) computes every median of a table in a few aggregate passes;
applying it (`apply_cleaning`) is one `select` with no shuffle, so the same
fitted values clean training rows, scoring rows and streamed rows alike.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from riskspark.functions.columns import as_number, is_missing, plain_decimal_text, truncate_long
from riskspark.operators.medians import approx_medians, exact_medians

# Value meaning "not employed" in DAYS_EMPLOYED; it is made missing before the median is taken.
EMPLOYMENT_SENTINEL = 365243
UNKNOWN = "Unknown"
UNKNOWN_STATUS = "X"


@dataclass(frozen=True)
class Rule:
    kind: str  # text | zero | median | flag | keep
    out_type: str = "double"  # string | long | double | byte
    token: str = UNKNOWN
    fallback: float = 0.0
    sentinel: float | None = None


KEEP = Rule("keep")


def _starts(name: str, *prefixes: str) -> bool:
    return any(name.startswith(p) for p in prefixes)


def application_rule(name: str, dtype: DataType) -> Rule:
    """Rules for loan applications (application_train and application_test)."""
    if name == "SK_ID_CURR":
        return Rule("keep", "long")
    if name == "TARGET":
        return Rule("keep", "byte")
    if (
        _starts(name, "NAME_")
        or name in ("CODE_GENDER", "OCCUPATION_TYPE", "WEEKDAY_APPR_PROCESS_START", "ORGANIZATION_TYPE")
        or ("_MODE" in name and name != "TOTALAREA_MODE")
    ):
        return Rule("text", "string")
    if _starts(name, "FLAG_", "REG_", "LIVE_"):
        return Rule("flag" if isinstance(dtype, StringType) else "zero", "long")
    if "CNT_SOCIAL_CIRCLE" in name or "AMT_REQ_CREDIT_BUREAU" in name:
        return Rule("zero", "long")
    if _starts(name, "CNT_", "DAYS_", "REGION_RATING_", "HOUR_"):
        sentinel = EMPLOYMENT_SENTINEL if name == "DAYS_EMPLOYED" else None
        return Rule("median", "long", sentinel=sentinel)
    fallback = 0.5 if name.startswith("EXT_SOURCE_") else 0.0
    return Rule("median", "double", fallback=fallback)


def bureau_rule(name: str, dtype: DataType) -> Rule:
    if name in ("SK_ID_CURR", "SK_ID_BUREAU"):
        return Rule("keep", "long")
    if isinstance(dtype, StringType) and not name.startswith("AMT_"):
        return Rule("text", "string")
    if name.startswith("AMT_"):
        return Rule("zero", "double")
    if _starts(name, "DAYS_", "CNT_") or name == "CREDIT_DAY_OVERDUE":
        return Rule("zero", "long")
    return KEEP


def bureau_balance_rule(name: str, dtype: DataType) -> Rule:
    if name == "STATUS":
        return Rule("text", "string", token=UNKNOWN_STATUS)
    if name == "MONTHS_BALANCE":
        return Rule("zero", "long")
    return KEEP


# Text columns of earlier applications filled with Unknown.
PREVIOUS_TEXT = (
    "NAME_CONTRACT_TYPE", "WEEKDAY_APPR_PROCESS_START", "NAME_CASH_LOAN_PURPOSE", "NAME_CONTRACT_STATUS",
    "NAME_PAYMENT_TYPE", "CODE_REJECT_REASON", "NAME_TYPE_SUITE", "NAME_CLIENT_TYPE", "NAME_GOODS_CATEGORY",
    "NAME_PORTFOLIO", "NAME_PRODUCT_TYPE", "CHANNEL_TYPE", "NAME_SELLER_INDUSTRY", "NAME_YIELD_GROUP",
    "PRODUCT_COMBINATION",
)
# Earlier-application columns filled with their median, and the fallback when a column is all missing.
PREVIOUS_MEDIAN_DOUBLE = {
    "AMT_ANNUITY": 0.0, "AMT_APPLICATION": 0.0, "AMT_CREDIT": 0.0, "AMT_DOWN_PAYMENT": 0.0,
    "AMT_GOODS_PRICE": 0.0, "SELLERPLACE_AREA": 0.0,
    "RATE_DOWN_PAYMENT": 0.15, "RATE_INTEREST_PRIMARY": 0.15, "RATE_INTEREST_PRIVILEGED": 0.15,
}
PREVIOUS_MEDIAN_LONG = {"HOUR_APPR_PROCESS_START": 12.0, "CNT_PAYMENT": 12.0}


def previous_application_rule(name: str, dtype: DataType) -> Rule:
    if name in ("SK_ID_CURR", "SK_ID_PREV"):
        return Rule("keep", "long")
    if name in PREVIOUS_TEXT:
        return Rule("text", "string")
    if name in PREVIOUS_MEDIAN_DOUBLE:
        return Rule("median", "double", fallback=PREVIOUS_MEDIAN_DOUBLE[name])
    if name in PREVIOUS_MEDIAN_LONG:
        return Rule("median", "long", fallback=PREVIOUS_MEDIAN_LONG[name])
    if name.startswith("DAYS_"):
        return Rule("zero", "long")
    return KEEP


def installments_rule(name: str, dtype: DataType) -> Rule:
    if name in ("SK_ID_CURR", "SK_ID_PREV"):
        return Rule("keep", "long")
    if name in ("NUM_INSTALMENT_VERSION", "NUM_INSTALMENT_NUMBER", "DAYS_INSTALMENT", "DAYS_ENTRY_PAYMENT"):
        return Rule("zero", "long")
    if name in ("AMT_INSTALMENT", "AMT_PAYMENT"):
        return Rule("zero", "double")
    return KEEP


def credit_card_rule(name: str, dtype: DataType) -> Rule:
    if name in ("SK_ID_CURR", "SK_ID_PREV"):
        return Rule("keep", "long")
    if name == "NAME_CONTRACT_STATUS":
        return Rule("text", "string")
    if name.startswith("AMT_"):
        return Rule("zero", "double")
    if name.startswith("CNT_") or name in ("MONTHS_BALANCE", "SK_DPD", "SK_DPD_DEF"):
        return Rule("zero", "long")
    return KEEP


PRESETS = {
    "application_train": application_rule,
    "application_test": application_rule,
    "bureau": bureau_rule,
    "bureau_balance": bureau_balance_rule,
    "previous_application": previous_application_rule,
    "installments_payments": installments_rule,
    "credit_card_balance": credit_card_rule,
}


@dataclass
class CleaningFit:
    """Fill values learned from one table: the median (or None) and the fill used."""

    table: str
    medians: dict[str, float | None] = field(default_factory=dict)
    fills: dict[str, float] = field(default_factory=dict)

    def to_json(self) -> str:
        return json.dumps({"table": self.table, "medians": self.medians, "fills": self.fills})

    @staticmethod
    def from_json(text: str) -> "CleaningFit":
        d = json.loads(text)
        return CleaningFit(d["table"], d["medians"], d["fills"])

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(self.table, c, self.medians[c], float(self.fills[c])) for c in self.medians]
        return spark.createDataFrame(rows, "table_name string, column_name string, median double, fill_value double")


def _rules(table: str, df: DataFrame) -> dict[str, Rule]:
    preset = PRESETS.get(table)
    if preset is None:
        return {}
    return {f.name: preset(f.name, f.dataType) for f in df.schema.fields}


def _number(df: DataFrame, name: str, rule: Rule) -> Column:
    dtype = df.schema[name].dataType
    v = as_number(F.col(name), dtype)
    if rule.sentinel is not None:
        v = F.when(v != F.lit(float(rule.sentinel)), v)
    return v


def median_columns(table: str, df: DataFrame) -> dict[str, Column]:
    """The parsed value expression of every median-filled column, in column order."""
    return {n: _number(df, n, r) for n, r in _rules(table, df).items() if r.kind == "median"}


def fit_cleaning(table: str, df: DataFrame, approximate: bool = False) -> CleaningFit:
    """Fit the fill values of a table's preset over all of its rows."""
    rules = _rules(table, df)
    values = median_columns(table, df)
    medians = approx_medians(df, values) if approximate else exact_medians(df, values)
    fills = {n: (medians[n] if medians[n] is not None else rules[n].fallback) for n in values}
    return CleaningFit(table, medians, fills)


def _cast(v: Column, out_type: str) -> Column:
    if out_type == "long":
        return truncate_long(v)
    if out_type == "byte":
        return v.cast("byte")
    return v.cast(out_type)


def cleaned_column(df: DataFrame, name: str, rule: Rule, fills: dict[str, float]) -> Column:
    dtype = df.schema[name].dataType
    c = F.col(name)
    if rule.kind == "keep":
        out = c if rule is KEEP else c.cast(rule.out_type)
    elif rule.kind == "text":
        if isinstance(dtype, StringType):
            out = F.coalesce(c, F.lit(rule.token))
        else:
            out = F.when(is_missing(c, dtype), F.lit(rule.token)).otherwise(plain_decimal_text(c.cast("double")))
    elif rule.kind == "flag":
        out = F.when(c == "Y", F.lit(1)).otherwise(F.lit(0)).cast("long")
    elif rule.kind == "zero":
        out = _cast(F.coalesce(_number(df, name, rule), F.lit(0.0)), rule.out_type)
    elif rule.kind == "median":
        if name not in fills:
            raise KeyError(f"no fitted fill value for {name}")
        out = _cast(F.coalesce(_number(df, name, rule), F.lit(float(fills[name]))), rule.out_type)
    else:
        raise ValueError(rule.kind)
    return out.alias(name)


def apply_cleaning(table: str, df: DataFrame, fit: CleaningFit | None = None) -> DataFrame:
    """Clean `df` by its table's preset in one projection; unknown tables pass through."""
    rules = _rules(table, df)
    if not rules:
        return df
    fills = fit.fills if fit is not None else {}
    return df.select([cleaned_column(df, n, rules[n], fills) for n in df.columns])


def clean_table(table: str, df: DataFrame, fit: CleaningFit | None = None) -> DataFrame:
    """Fit (when needed) and apply a table's preset."""
    if fit is None and any(r.kind == "median" for r in _rules(table, df).values()):
        fit = fit_cleaning(table, df)
    return apply_cleaning(table, df, fit)


def clean_dataset(data: dict[str, DataFrame], fits: dict[str, CleaningFit] | None = None) -> dict[str, DataFrame]:
    """Clean every table by its preset; tables without a preset pass unchanged. No row is dropped."""
    fits = fits or {}
    return {name: clean_table(name, df, fits.get(name)) for name, df in data.items()}
