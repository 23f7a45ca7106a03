"""Validation and profiling of delivered tables.

Each check is a single aggregate pass over its table (conditional counts per
column), so any number of checks costs one scan; only the one-row result
reaches the driver, where it is turned into a findings table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.functions.columns import is_missing

_NUMERIC = ("bigint", "int", "smallint", "tinyint", "double", "float")
_INTEGRAL = ("bigint", "int", "smallint", "tinyint")

FINDINGS_SCHEMA = "table_name string, check string, column_name string, severity string, violations bigint"


def validate_table(df: DataFrame, table: str, key: str = "SK_ID_CURR", label: str | None = None) -> DataFrame:
    """Findings with violations > 0: errors (empty_table, missing_column, null_key, invalid_label) and
    warnings (duplicate_key, all_null_column, non_integer_key/label, negative_amount, positive_days)."""
    spark = df.sparkSession
    dtypes = dict(df.dtypes)
    fields = {f.name: f.dataType for f in df.schema.fields}
    expected = [key] + ([label] if label else [])
    aggs = [F.count(F.lit(1)).alias("rows")]
    if key in dtypes:
        aggs.append(F.count_if(F.col(key).isNull()).alias("null_key"))
    if label and label in dtypes:
        aggs.append(F.count_if(F.col(label).isNotNull() & ~F.coalesce(F.col(label).try_cast("double").isin(0, 1), F.lit(False))).alias("invalid_label"))
    for name in df.columns:
        aggs.append(F.count_if(~is_missing(F.col(name), fields[name])).alias(f"present::{name}"))
        if dtypes[name] in _NUMERIC and name.startswith("AMT_"):
            aggs.append(F.count_if(F.col(name) < 0).alias(f"negative::{name}"))
        if dtypes[name] in _NUMERIC and name.startswith("DAYS_"):
            aggs.append(F.count_if((F.col(name) > 0) & ~is_missing(F.col(name), fields[name])).alias(f"positive::{name}"))
    r = df.agg(*aggs).first().asDict()
    if key in dtypes:
        # Distinct keys in their own one-column pass: a distinct aggregate beside the other counts would
        # expand every row of every column.
        r["distinct_key"] = df.select(key).filter(F.col(key).isNotNull()).distinct().count()

    findings: list[tuple] = []

    def add(check: str, column: str | None, severity: str, n: int) -> None:
        if n and n > 0:
            findings.append((table, check, column, severity, int(n)))

    rows = r["rows"]
    add("empty_table", None, "error", 1 if rows == 0 else 0)
    for c in expected:
        add("missing_column", c, "error", 0 if c in dtypes else 1)
    if key in dtypes:
        add("null_key", key, "error", r["null_key"])
        add("duplicate_key", key, "warning", rows - r["distinct_key"])
        add("non_integer_key", key, "warning", 0 if dtypes[key] in _INTEGRAL else 1)
    if label and label in dtypes:
        add("invalid_label", label, "error", r["invalid_label"])
        add("non_integer_label", label, "warning", 0 if dtypes[label] in _INTEGRAL else 1)
    for name in df.columns:
        if rows > 0 and r[f"present::{name}"] == 0:
            add("all_null_column", name, "warning", rows)
        add("negative_amount", name, "warning", r.get(f"negative::{name}", 0))
        add("positive_days", name, "warning", r.get(f"positive::{name}", 0))
    return spark.createDataFrame(findings, FINDINGS_SCHEMA)


def profile_table(df: DataFrame, table: str) -> DataFrame:
    """One row per column: data_type, row_count, null_count (NULL, or NaN for doubles), is_numeric."""
    spark = df.sparkSession
    fields = {f.name: f.dataType for f in df.schema.fields}
    r = df.agg(F.count(F.lit(1)).alias("rows"),
               *[F.count_if(is_missing(F.col(c), fields[c])).alias(f"m{i}") for i, c in enumerate(df.columns)]).first()
    rows = [(table, c, t, r["rows"], r[f"m{i}"], t in _NUMERIC) for i, (c, t) in enumerate(df.dtypes)]
    return spark.createDataFrame(
        rows, "table_name string, column_name string, data_type string, row_count bigint, null_count bigint, is_numeric boolean")


def repeated_rows(df: DataFrame, table: str, alike: list[str]) -> DataFrame:
    """Total, distinct and repeated rows; keys_with_conflict counts `alike` values carried by 2+ different rows."""
    spark = df.sparkSession
    # Grouping compares NULL with NULL and NaN with NaN as equal, as wanted here.
    distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    stats = distinct_rows.agg(F.count(F.lit(1)).alias("distinct_rows"), F.sum("_copies").alias("total_rows")).first()
    conflicts = 0
    if alike and all(c in df.columns for c in alike):
        conflicts = (distinct_rows.groupBy(*alike).agg(F.count(F.lit(1)).alias("_variants"))
                     .filter(F.col("_variants") > 1).count())
    total = stats["total_rows"] or 0
    distinct = stats["distinct_rows"] or 0
    return spark.createDataFrame(
        [(table, int(total), int(distinct), int(total - distinct), int(conflicts))],
        "table_name string, total_rows bigint, distinct_rows bigint, repeated_rows bigint, keys_with_conflict bigint")


def _sketch_input(df: DataFrame, c: str):
    t = dict(df.dtypes)[c]
    if t in ("bigint", "int", "smallint", "tinyint"):
        return F.col(c).cast("long")
    # Text and real numbers enter as non-empty text, so '' and NaN are values too.
    return F.concat(F.lit("v:"), F.col(c).cast("string"))


def approx_distinct(df: DataFrame, table: str, lg_k: int = 14) -> DataFrame:
    """Approximate distinct non-NULL values per column from HyperLogLog sketches (2^lg_k buckets), one pass."""
    spark = df.sparkSession
    r = df.agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(_sketch_input(df, c), lg_k)).alias(f"d{i}")
                 for i, c in enumerate(df.columns)]).first()
    return spark.createDataFrame([(table, c, int(r[f"d{i}"])) for i, c in enumerate(df.columns)],
                                 "table_name string, column_name string, approx_distinct bigint")


def numeric_profile(df: DataFrame, exclude: tuple[str, ...] = ("SK_ID_CURR", "TARGET")) -> DataFrame:
    """min, max, mean and zero count of every numeric column, as doubles."""
    spark = df.sparkSession
    cols = [c for c, t in df.dtypes if t in _NUMERIC and c not in exclude]
    aggs = []
    for i, c in enumerate(cols):
        v = F.col(c).cast("double")
        aggs += [F.min(v).alias(f"a{i}"), F.max(v).alias(f"b{i}"), F.avg(v).alias(f"c{i}"),
                 F.count_if(v == 0).alias(f"z{i}")]
    r = df.agg(*aggs).first() if aggs else None
    rows = [(c, r[f"a{i}"], r[f"b{i}"], r[f"c{i}"], r[f"z{i}"]) for i, c in enumerate(cols)]
    return spark.createDataFrame(
        rows, "column_name string, min_value double, max_value double, mean_value double, zero_count bigint")


def missing_cells(df: DataFrame) -> F.Column:
    """Total NULL or NaN cells over all columns, as one aggregate expression."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    total = F.lit(0).cast("long")
    for c in df.columns:
        total = total + F.count_if(is_missing(F.col(c), fields[c]))
    return total


def population_stability(expected: DataFrame, actual: DataFrame, columns: list[str], bins: int = 10) -> DataFrame:
    """Population stability index per column: bins are `expected`'s approximate quantiles, shares compared
    as sum((a - e) * ln(a / e)), with empty bins floored at 1e-6. Two aggregate passes per table."""
    import math

    spark = expected.sparkSession
    qs = [i / bins for i in range(1, bins)]
    edges_row = expected.agg(*[F.percentile_approx(F.col(c).cast("double"), qs, 10_000).alias(f"e{i}")
                               for i, c in enumerate(columns)]).first()
    edges = {c: sorted(set(edges_row[f"e{i}"] or [])) for i, c in enumerate(columns)}

    def shares(df: DataFrame) -> dict:
        # Each row's bin per column is one expression (edges below the value); the (column, bin) pairs are
        # then counted by a partially aggregated groupBy, at most columns x bins rows per task.
        bins_of = []
        for i, c in enumerate(columns):
            edge_array = F.array(*[F.lit(e) for e in edges[c]]) if edges[c] else F.array().cast("array<double>")
            x = F.col(c).cast("double")
            bins_of += [F.lit(i), F.size(F.filter(edge_array, lambda e: x > e))]
        pairs = df.select(F.inline(F.array(*[F.struct(bins_of[2 * i].alias("c"), bins_of[2 * i + 1].alias("b"))
                                              for i in range(len(columns))])))
        counts = pairs.groupBy("c", "b").agg(F.count(F.lit(1)).alias("n")).collect()
        out = {"_n": df.count()}
        for r in counts:
            out[f"c{r['c']}_{r['b']}"] = r["n"]
        return out

    e, a = shares(expected), shares(actual)
    rows = []
    for i, c in enumerate(columns):
        psi = 0.0
        for k in range(len(edges[c]) + 1):
            pe = max(e.get(f"c{i}_{k}", 0) / max(e["_n"], 1), 1e-6)
            pa = max(a.get(f"c{i}_{k}", 0) / max(a["_n"], 1), 1e-6)
            psi += (pa - pe) * math.log(pa / pe)
        level = "none" if psi < 0.1 else "moderate" if psi < 0.25 else "major"
        rows.append((c, len(edges[c]) + 1, float(psi), level))
    return spark.createDataFrame(rows, "feature string, bins int, psi double, drift string")
