import numpy as np
import pytest
from pyspark.sql import functions as F

from riskspark.llm.whitening import eigenvalues_above, fixed_point, leading_components, three_diagonals, whiten


def spread(seed, values):
    """A symmetric matrix with these eigenvalues."""
    turn, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))
    return (turn * values) @ turn.T


@pytest.mark.parametrize("values", [np.arange(30, 0, -1.0), np.r_[5, 5, 5, 3, 3, np.full(20, 1.0)], np.r_[1e6, 1.0, 1 - 1e-9, 1e-3, np.zeros(6)],
                                    np.geomspace(1, 1e-12, 12), np.ones(1), np.r_[2.0, 1.0]])
def test_components_are_those_of_a_full_decomposition(values):
    for seed in range(5):
        a = spread(seed, values)
        found, vectors = leading_components(a, 8)
        wanted = np.linalg.eigvalsh(a)[::-1][:8]
        assert len(found) >= min(8, (values > 1e-9 * values.max()).sum())
        assert np.allclose(found, wanted[:len(found)], atol=1e-12 * values.max())
        assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-10)
        assert np.allclose(a @ vectors, vectors * found, atol=1e-11 * values.max())


def test_counts_of_eigenvalues():
    a = spread(1, np.arange(10.0))
    assert [eigenvalues_above(x, *three_diagonals(a)) for x in (-1, 0.5, 4.5, 8.5, 9.5)] == [10, 9, 5, 1, 0]


def test_whitened_rows(spark):
    rng = np.random.default_rng(2)
    data = np.floor(rng.standard_normal((400, 10)) @ np.diag(np.arange(1, 11)) * 20) + 10**9
    # Made-up rows: repeats, nulls and other lengths beside the usable ones.
    rows = [(i, [int(x) for x in v]) for i, v in enumerate(data)] + [(0, [int(x) for x in data[0]])] * 3 + [(900, [int(x) for x in data[5]])]
    odd = [(901, None), (902, [None] * 10), (903, [1, 2]), (904, []), (905, [2**41] * 10)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, vector array<long>").withColumn("component", F.lit("a clashing name"))
    found = whiten(frame, 4).toPandas()
    assert len(found) == 4 * len(rows) and set(found.n) == {400} and found.identity_error.max() < 1e-9
    values, vectors = np.linalg.eigh(np.cov(data.T, bias=True))
    assert np.allclose(found.groupby("component").explained.first(), values[::-1][:4] / values.sum(), rtol=1e-9)
    mine = found[found.vec_id < 900].drop_duplicates(["vec_id", "component"]).pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    plain = (data - data.mean(0)) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert np.allclose(mine * np.sign((mine * plain).sum(0)), plain, atol=1e-7)
    sums = [sum(int(x) for x in column) for column in data.T]
    assert all(r.deviation == sum((400 * int(x) - s)**2 for x, s in zip(data[r.vec_id], sums)) for r in found[found.vec_id < 900].itertuples())


def test_tables_without_variance(spark):
    frame = spark.createDataFrame([(1, [3, 4]), (2, [3, 4])], "vec_id long, vector array<long>")
    assert whiten(frame).count() == 0 and whiten(frame.limit(0)).count() == 0


def test_huge_entries_stay_exact(spark):
    rows = [(i, [(1 << 39) * (i % 3 - 1) + i, i]) for i in range(9)]
    found = whiten(spark.createDataFrame(rows, "vec_id long, vector array<long>")).toPandas()
    sums = [sum(v[d] for _, v in rows) for d in (0, 1)]
    assert all(int(r.deviation) == sum((9 * x - s)**2 for x, s in zip(rows[r.vec_id][1], sums)) for r in found.itertuples())


def test_fixed_point(spark):
    rows = [([0.5, -0.01],), ([float("nan")],), ([None],), (None,), ([],)]
    found = spark.createDataFrame(rows, "v array<float>").select(fixed_point("v", 64)).collect()
    assert [r[0] for r in found] == [[32, -1], None, None, None, None]
