"""Column expressions shared by every job.

Each helper returns a `Column`, so it stays inside whole-stage codegen and
composes into a single `select`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType

# A number as delivered in text: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent, surrounded by white space.
DECIMAL_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"

# Risk bands: a probability below LOW_RISK_BELOW is Low, below HIGH_RISK_FROM
# Medium, otherwise High; each band carries its lending advice.
LOW_RISK_BELOW = 0.3
HIGH_RISK_FROM = 0.7
BAND_ADVICE = {"Low": "approve", "Medium": "review", "High": "decline"}

# Cut on the default probability above which an application is predicted to default.
DECISION_CUT = 0.5


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_floating(dtype: DataType) -> bool:
    return isinstance(dtype, (DoubleType, FloatType))


def as_number(c: str | Column, dtype: DataType) -> Column:
    """A column as a double where NULL, NaN and unparsable text become NULL."""
    c = col_of(c)
    if dtype.typeName() == "string":
        stripped = F.regexp_replace(c, r"^\s+|\s+$", "")
        return F.when(c.rlike(DECIMAL_TEXT), stripped.try_cast("double"))
    d = c.cast("double")
    if is_floating(dtype):
        return F.when(~F.isnan(d), d)
    return d


def is_missing(c: str | Column, dtype: DataType) -> Column:
    """NULL, or NaN for floating columns."""
    c = col_of(c)
    if is_floating(dtype):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def truncate_long(c: Column) -> Column:
    """Truncate toward zero into a bigint (NULL for values outside the bigint range)."""
    return F.when(c.isNotNull(), F.when(c < 0, F.ceil(c)).otherwise(F.floor(c))).try_cast("long")


def safe_ratio(a: Column, b: Column) -> Column:
    """a / b, or 0 when b is 0 or either side is missing; never clipped."""
    return F.coalesce(F.try_divide(a, F.when(b != 0, b)), F.lit(0.0))


def plain_decimal_text(c: Column) -> Column:
    """A double as plain decimal text without exponent: 0.0003, 0.0573, 1.0."""
    digits = F.regexp_replace(c.cast("decimal(38,18)").cast("string"), "0+$", "")
    return F.when(digits.endswith("."), F.concat(digits, F.lit("0"))).otherwise(digits)


def risk_band(p: Column) -> Column:
    """Low below 0.3, Medium below 0.7, High from 0.7; NULL for a missing score."""
    return (
        F.when(p.isNull() | F.isnan(p), F.lit(None).cast("string"))
        .when(p < LOW_RISK_BELOW, F.lit("Low"))
        .when(p < HIGH_RISK_FROM, F.lit("Medium"))
        .otherwise(F.lit("High"))
    )


def band_advice(band: Column) -> Column:
    expr = F.lit(None).cast("string")
    for name, advice in reversed(list(BAND_ADVICE.items())):
        expr = F.when(band == name, F.lit(advice)).otherwise(expr)
    return expr


def predicted_class(p: Column) -> Column:
    return F.when(p > DECISION_CUT, F.lit(1)).otherwise(F.lit(0))


def format_currency(c: Column) -> Column:
    """'$' and the amount to two decimals with thousands separators: $150,000.50, $-1,234.50."""
    return F.when(c.isNotNull(), F.concat(F.lit("$"), F.format_number(c, 2)))


def format_percentage(ratio: Column) -> Column:
    """A ratio as a percentage to two decimals without separators: 0.1234 -> 12.34%."""
    return F.when(ratio.isNotNull(), F.concat(F.call_function("format_number", ratio * 100, F.lit("0.00")), F.lit("%")))


def with_known_values(df: DataFrame) -> DataFrame:
    """`df` with NaN as NULL."""
    return df.select([F.when(~is_missing(f.name, f.dataType), F.col(f.name)).alias(f.name) for f in df.schema.fields])
