import numpy as np
from pyspark.sql import functions as F

from riskspark.operators.medians import approx_medians, exact_medians


def _frame(spark, columns):
    n = len(next(iter(columns.values())))
    rows = [tuple(None if v is None else float(v) for v in vals) for vals in zip(*columns.values())]
    assert len(rows) == n
    return spark.createDataFrame(rows, ", ".join(f"{c} double" for c in columns))


def _expected(values):
    vals = [v for v in values if v is not None]
    return float(np.median(vals)) if vals else None


def test_exact_medians_match_numpy_with_forced_narrowing(spark):
    rng = np.random.default_rng(7)
    n = 4001
    cols = {
        "continuous": list(rng.normal(size=n)),
        "ties": list(rng.integers(0, 5, size=n)),
        "even": list(rng.normal(size=n - 1)) + [None],
        "skewed": [0.0] * (n // 2) + list(rng.exponential(size=n - n // 2)),
        "empty": [None] * n,
        "constant": [3.5] * n,
    }
    df = _frame(spark, cols).repartition(7)
    values = {c: F.col(c) for c in cols}
    got = exact_medians(df, values, gather_limit=50, buckets=16)
    for c, vals in cols.items():
        assert got[c] == _expected(vals), c


def test_exact_median_of_small_even_count_is_mean_of_middle_pair(spark):
    df = _frame(spark, {"x": [1, 2, 3, 10, None]})
    assert exact_medians(df, {"x": F.col("x")}) == {"x": 2.5}


def test_approx_medians_stay_within_rank_error(spark):
    rng = np.random.default_rng(3)
    vals = list(rng.normal(size=20000))
    df = _frame(spark, {"x": vals})
    m = approx_medians(df, {"x": F.col("x")})["x"]
    arr = np.array(vals)
    below, above = (arr < m).sum(), (arr > m).sum()
    assert below <= 0.501 * len(arr) and above <= 0.501 * len(arr)
