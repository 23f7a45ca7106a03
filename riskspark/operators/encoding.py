"""Category codes and the numeric model input.

Codes are fitted once on the cleaned training applications: a value's code
is its 0-based position among its column's distinct values in code-point
order (columns of numbers held as text sort by number, with ``Unknown``
last). Scoring reuses the stored codes, so a row's encoding never depends on
its batch; a value unseen in training encodes as -1.
"""

from __future__ import annotations

import json
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskspark.operators.cleaning import UNKNOWN

# A column with more fitted codes than this is encoded by a join with them instead of a literal in the plan.
INLINE_CODE_LIMIT = 50_000

CODES_SCHEMA = "column_name string, value string, code bigint"


def fit_category_codes(df: DataFrame, text_columns: list[str], numeric_text: list[str] = ()) -> DataFrame:
    """(column_name, value, code) for every distinct value of each text column, 'Unknown' included.

    Distinct values are found with a partially aggregated groupBy; the rank
    window then runs per column over its distinct values only.
    """
    if not text_columns:
        return df.sparkSession.createDataFrame([], CODES_SCHEMA)
    pairs = ", ".join(f"'{c}', `{c}`" for c in text_columns)
    long = df.selectExpr(f"stack({len(text_columns)}, {pairs}) as (column_name, value)")
    values = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n")).drop("_n")
    values = values.filter(F.col("value").isNotNull())
    numeric = F.col("column_name").isin(*numeric_text) if numeric_text else F.lit(False)
    as_number = F.when(numeric, F.col("value").try_cast("double"))
    last = F.when(numeric & (F.col("value") == UNKNOWN), F.lit(1)).otherwise(F.lit(0))
    order = Window.partitionBy("column_name").orderBy(last, as_number, F.col("value"))
    return values.select("column_name", "value", (F.row_number().over(order) - 1).cast("long").alias("code"))


def codes_to_dict(codes: DataFrame) -> dict[str, dict[str, int]]:
    out: dict[str, dict[str, int]] = {}
    for r in codes.collect():
        out.setdefault(r["column_name"], {})[r["value"]] = int(r["code"])
    return out


def _looked_up(values: Column, mapping: dict[str, int]) -> Column:
    """The code of each value, NULL where `mapping` has none.

    Values lie in short lists by their checksum, so a look-up takes as long whatever their number. The lists reach Spark as
    one literal: an expression per value takes the driver longer to build than the rows take to encode.
    """
    lists: list[list[str]] = [[] for _ in range(len(mapping) // 2 + 1)]
    for value in mapping:
        lists[crc32(value.encode()) % len(lists)].append(value)
    literal = lambda held, kind: F.from_json(F.lit(json.dumps(held)), f"array<array<{kind}>>", {"mode": "FAILFAST"})
    at = (F.crc32(values.cast("binary")) % len(lists)).cast("int")
    place = F.array_position(F.get(literal(lists, "string"), at), values).cast("int")
    return F.get(F.get(literal([[mapping[v] for v in found] for found in lists], "double"), at), place - 1)


def encode_text(df: DataFrame, codes: dict[str, dict[str, int]], columns: list[str]) -> DataFrame:
    """Replace each text column in `columns` by its code as a double (-1 when unseen, NULL stays NULL)."""
    found = {}
    for c in columns:
        mapping = codes.get(c, {})
        if len(mapping) <= INLINE_CODE_LIMIT:
            found[c] = _looked_up(F.col(c), mapping)
        else:
            # The driver holds the codes already, so they are small enough to send to every executor; the rows stay where they are.
            table = df.sparkSession.createDataFrame([(v, float(code)) for v, code in mapping.items()], f"`_value_{c}` string, `_code_{c}` double")
            df = df.join(F.broadcast(table), F.col(c) == F.col(f"_value_{c}"), "left")
            found[c] = F.col(f"_code_{c}")
    joined = [f"_{kind}_{c}" for c in columns if len(codes.get(c, {})) > INLINE_CODE_LIMIT for kind in ("value", "code")]
    return df.withColumns({c: F.when(F.col(c).isNotNull(), F.coalesce(code, F.lit(-1.0))) for c, code in found.items()}).drop(*joined)


def aligned_numeric(df: DataFrame, feature_names: list[str], codes: dict[str, dict[str, int]],
                    text_columns: list[str]) -> tuple[DataFrame, Column]:
    """`df` with text columns encoded, and over it the array of the model features in training order as doubles
    (absent ones 0, text ones as codes)."""
    present = set(df.columns)
    encoded = encode_text(df, codes, [c for c in text_columns if c in present])
    quoted = (f"`{c.replace('`', '``')}`" if c in present else "NULL" for c in feature_names)
    return encoded, F.expr(f"array({', '.join(f'coalesce(cast({c} AS double), 0D)' for c in quoted)})")
