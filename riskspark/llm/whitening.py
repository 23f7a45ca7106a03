"""Whitening of embeddings: leading principal components scaled to unit variance.

Vectors are whole numbers (`fixed_point` makes them), so sums and products are exact and
results don't depend on how rows are partitioned. Spark sums the covariance, a matrix of the
vectors' length. Its leading eigenvalues are found one by one: the signs of the pivots of the
shifted matrix (its LDLᵀ inertia) tell how many eigenvalues lie above a number, bisection leaves one in an interval,
Rayleigh quotient iteration finds it there, and the counts around the result prove its place in the order.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskspark.llm.vectors import finite, has_only, matrix
from riskspark.session import ship_package, work_path

COMPONENTS = 16
LARGEST = 1 << 40  # entries stay below it
_EXACT = 1 << 53  # whole numbers up to here are exact as doubles


def fixed_point(vector: str, scale: int) -> Column:
    """Every entry x of a vector as floor(scale * x); null for vectors that are null or empty, or hold nulls or values that aren't finite."""
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    return F.when(has_only(vector, lambda x: finite(x.cast("double"))), whole)


def three_diagonals(symmetric: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same eigenvalues, by reflections."""
    a = symmetric.copy()
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = np.linalg.norm(v)
        if size:
            v /= size
            a[k + 1:] -= 2 * np.outer(v, v @ a[k + 1:])
            a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy()


def eigenvalues_above(shift: float, diagonal: np.ndarray, beside: np.ndarray) -> int:
    """How many eigenvalues exceed `shift`: the positive pivots of the LDLᵀ factors of the shifted matrix."""
    tiny = np.finfo(float).tiny ** 0.5
    count, pivot = 0, 1.0
    for a, b in zip(diagonal.tolist(), [0.0, *beside.tolist()]):
        pivot = a - shift - b * b / pivot
        if abs(pivot) < tiny:
            pivot = -tiny
        count += pivot > 0
    return count


def leading_components(covariance: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray]:
    """The `number` largest eigenvalues and their unit eigenvectors (as columns), largest first.

    Directions without variance are left out, so there may be fewer.
    """
    size = len(covariance)
    largest = np.abs(covariance).sum(1).max(initial=0.0)
    near = 4 * size * np.finfo(float).eps * largest
    diagonal, beside = three_diagonals(covariance)
    values, vectors = [], np.zeros((size, 0))
    rng = np.random.default_rng(0)

    def inverse_step(vector: np.ndarray, shift: float) -> np.ndarray:
        shifted = covariance - shift * np.eye(size)
        try:
            vector = np.linalg.solve(shifted, vector)
        except np.linalg.LinAlgError:
            vector = np.linalg.solve(shifted + near * np.eye(size), vector)
        for _ in range(2):  # what earlier components explain is taken out, twice against rounding
            vector = vector / np.linalg.norm(vector)
            vector = vector - vectors @ (vectors.T @ vector)
        return vector / np.linalg.norm(vector)

    for place in range(1, min(number, size) + 1):
        if not largest or eigenvalues_above(near, diagonal, beside) < place:
            break
        low, high = 0.0, largest + near
        while True:
            # Halve the interval until no other eigenvalue is in it, or equal ones are all that is left.
            while high - low > near and eigenvalues_above(low, diagonal, beside) - eigenvalues_above(high, diagonal, beside) > 1:
                middle = (low + high) / 2
                low, high = (middle, high) if eigenvalues_above(middle, diagonal, beside) >= place else (low, middle)
            vector = rng.standard_normal(size)
            for _ in range(3):
                vector = inverse_step(vector, (low + high) / 2)
            for _ in range(20):
                value = float(vector @ covariance @ vector)
                if np.linalg.norm(covariance @ vector - value * vector) <= near / 4:
                    break
                vector = inverse_step(vector, value)
            value = float(vector @ covariance @ vector)
            if eigenvalues_above(value + near, diagonal, beside) < place <= eigenvalues_above(value - near, diagonal, beside):
                break
            middle = (low + high) / 2
            if high - low <= near:
                break
            low, high = (middle, high) if eigenvalues_above(middle, diagonal, beside) >= place else (low, middle)
        values.append(value)
        vectors = np.column_stack([vectors, vector])
    return np.array(values), vectors


def _summed(rows: DataFrame, amounts, exact: bool = True) -> list:
    """Sums over all rows of the numbers that `amounts(vectors)` gives for some; each task adds up its own first."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                found = amounts(matrix(batch["vector"]))
                total = found if total is None else total + found
        if total is not None:
            values = [Decimal(int(v)) for v in total] if exact else total
            yield pa.record_batch({"place": pa.array(range(len(total)), pa.int32()), "value": pa.array(values, pa.decimal128(38, 0) if exact else pa.float64())})

    sums = rows.select("vector").mapInArrow(add_up, f"place int, value {'decimal(38,0)' if exact else 'double'}").groupBy("place").agg(F.sum("value").alias("value"))
    return [int(r["value"]) if exact else r["value"] for r in sums.orderBy("place").collect()]


def _whole(values: np.ndarray, largest: int, limit: int) -> np.ndarray:
    """The values in a type in which results up to `largest` are exact."""
    return values if largest < limit else values.astype(object)


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Every vector's whitened components: vec_id, component, n, deviation, whitened, explained, identity_error.

    `vectors` has vec_id and vector, an array of whole numbers. Means and covariance are those of the `n` different
    vectors, each counted once. `component` counts from 1 by falling variance, of which it `explained` that share;
    `whitened` has mean 0 and variance 1 over the different vectors, and `identity_error` is the largest difference of their
    covariance from the identity, measured on them. `deviation` is the exact squared distance from the mean, times n squared. A component's sign
    is arbitrary but the same in all rows. Rows that repeat are all returned. Vectors that are null or empty, or hold nulls or entries of
    2**40 or more, are left out, and so are those of another length than most. Directions without variance are no components,
    so equal vectors alone give no rows.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    path = work_path(spark, "whitening")
    rows = vectors.select("vec_id", F.col("vector").cast("array<long>").alias("vector")).where(has_only("vector", lambda x: F.abs(x) < LARGEST))
    rows.select("vector").distinct().write.parquet(f"{path}/different")
    different = spark.read.parquet(f"{path}/different")
    sizes = different.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size, n = sizes or (1, 0)
    different, rows = (frame.where(F.size("vector") == size) for frame in (different, rows))
    sums = np.array(_summed(different, lambda x: x.astype(object).sum(0) if len(x) * LARGEST > 1 << 62 else x.sum(0).astype(object)) or [0] * size, object)
    # Entries are taken from a whole number next to their mean before anything is multiplied.
    middle = np.array([int(s) // max(n, 1) for s in sums], np.int64)
    beyond = sums - n * middle.astype(object)

    def products(x: np.ndarray) -> np.ndarray:
        x = x - middle
        top = int(np.abs(x).max())
        return (_whole(x.astype(float) if top < _EXACT else x, top * top * len(x), _EXACT).T @ x).astype(object).ravel()

    gram = np.array(_summed(different, products) or [0] * size * size, object).reshape(size, size)
    scatter = n * gram - np.outer(beyond, beyond)
    covariance = np.array([[v / max(n * n, 1) for v in row] for row in scatter], float)
    values, directions = leading_components(covariance, components)
    scaled = directions / np.sqrt(values)
    shares = values / max(np.trace(covariance), np.finfo(float).tiny)

    def centred(x: np.ndarray) -> np.ndarray:
        """n times each vector's difference from the mean, exactly."""
        x = x - middle
        return n * _whole(x, 2 * n * int(np.abs(x).max(initial=0) + 1), 1 << 62) - (beyond if n > 1 << 60 else beyond.astype(np.int64))

    def whitened(x: np.ndarray) -> np.ndarray:
        return (centred(x) / n).astype(float) @ scaled

    found = _summed(different, lambda x: (whitened(x).T @ whitened(x)).ravel(), exact=False)
    error = float(np.abs(np.array(found) / n - np.eye(len(values)).ravel()).max(initial=0.0)) if found else 0.0

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch) and len(values):
                x = matrix(batch["vector"])
                apart = centred(x)
                squares = (_whole(apart, int(np.abs(apart).max()) ** 2 * size, 1 << 62) ** 2).sum(1)
                deviation = pa.array([Decimal(int(v)) for v in squares], pa.decimal128(38, 0))
                each = pa.array(np.repeat(np.arange(len(x)), len(values)))
                yield pa.record_batch({"vec_id": batch["vec_id"].take(each), "component": pa.array(np.tile(np.arange(1, len(values) + 1, dtype=np.int32), len(x))),
                                       "deviation": deviation.take(each), "whitened": whitened(x).ravel(), "explained": np.tile(shares, len(x))})

    id_type = rows.schema["vec_id"].dataType.simpleString()
    return (rows.mapInArrow(project, f"vec_id {id_type}, component int, deviation decimal(38,0), whitened double, explained double")
            .select("vec_id", "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened", "explained", F.lit(error).alias("identity_error")))
