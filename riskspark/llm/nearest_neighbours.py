"""Nearest neighbours by cross-polytope hashing.

A table's hash turns a vector at random, by signs and fast Hadamard transforms, and
takes the axis it then lies closest to. A query looks into the buckets of the axes
it lies closest to itself, in several tables, and ranks what it finds there by exact
Euclidean distance. Equal vectors take part once: those with the smallest ids stand for all.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskspark.session import ship_package, work_path

TABLES = 8
PROBES = 20
NEIGHBOURS = 10
BUCKET_ROWS = 5_000
_TURNS = 3


def turned(vectors: np.ndarray, table: int) -> np.ndarray:
    """The vectors after the table's pseudo-random rotation, padded to a power of two."""
    size = 1 << max(vectors.shape[1] - 1, 0).bit_length()
    out = np.zeros((len(vectors), size))
    out[:, :vectors.shape[1]] = vectors
    rng = np.random.default_rng(table)
    for _ in range(_TURNS):
        out *= rng.choice([-1.0, 1.0], size)
        width = 1
        while width < size:
            pairs = out.reshape(len(out), -1, 2, width)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(out), size)
            width *= 2
    return out


def closest_axes(vectors: np.ndarray, table: int, number: int) -> np.ndarray:
    """The `number` signed axes closest to each vector, closest first."""
    values = turned(vectors, table)
    return np.argsort(-np.concatenate([values, -values], 1), axis=1, kind="stable")[:, :number]


def _usable(vector: str) -> Column:
    plain = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.col(vector).isNotNull() & plain & F.exists(vector, lambda x: x != 0)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def _search(vectors: DataFrame, queries: DataFrame, found: int, tables: int, probes: int, parts: int) -> DataFrame:
    """Nearest rows of `vectors` in the buckets that each query looks into: query vector's key, vec_id, score."""
    def bucketed(number: int):
        def place(batches):
            for batch in batches:
                if not len(batch):
                    continue
                lengths = batch["size"].to_numpy()
                for size in np.unique(lengths):
                    rows = batch.filter(pa.array(lengths == size))
                    data = rows["vector"].flatten().to_numpy().reshape(len(rows), -1)
                    for table in range(tables):
                        axes = closest_axes(data, table, number)
                        take = np.repeat(np.arange(len(rows)), axes.shape[1])
                        own = rows.take(pa.array(take))
                        yield pa.record_batch({"bucket": (axes.ravel() + 1_000_003 * table).astype(np.int64)} | {c: own[c] for c in rows.schema.names})
        return place

    def rank(cell: pa.Table, asked: pa.Table) -> pa.Table:
        out: dict[str, list] = {"key": [], "vec_id": [], "score": []}
        if len(cell) and len(asked):
            data, ids = _matrix(cell["vector"]), cell["ids"].to_pylist()
            lowest = np.array([min(i) for i in ids])
            for key, query in zip(asked["key"].to_pylist(), _matrix(asked["vector"])):
                score = np.sqrt(((data - query) ** 2).sum(1))
                near = np.flatnonzero(score <= np.partition(score, min(found, len(score)) - 1)[min(found, len(score)) - 1])
                rows = sorted((score[i], vec_id) for i in near[np.lexsort((lowest[near], score[near]))[:found]] for vec_id in ids[i])[:found]
                for value, vec_id in rows:
                    out["key"].append(key)
                    out["vec_id"].append(vec_id)
                    out["score"].append(value)
        return pa.table(out, schema=pa.schema([("key", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]))

    # Large buckets are dealt out in parts, each of which sees all of the bucket's queries.
    cells = vectors.mapInArrow(bucketed(1), "bucket long, key long, size int, vector array<double>, ids array<long>")
    cells = cells.withColumn("part", F.pmod("key", F.lit(parts)).cast("int"))
    asked = queries.mapInArrow(bucketed(probes), "bucket long, key long, size int, vector array<double>")
    asked = asked.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    near = (cells.groupBy("bucket", "size", "part").cogroup(asked.groupBy("bucket", "size", "part"))
            .applyInArrow(rank, "key long, vec_id long, score double").distinct())
    order = Window.partitionBy("key").orderBy("score", "vec_id")
    return near.withColumn("place", F.row_number().over(order)).where(F.col("place") <= found).drop("place")


def nearest_neighbours(vectors: DataFrame, queries: Column, number: int = NEIGHBOURS, tables: int = TABLES,
                       probes: int = PROBES) -> DataFrame:
    """The nearest other rows of each row that `queries` marks: query_id, rank, vec_id, score.

    `vectors` has vec_id and embedding. Vectors that are null or zero, or hold nulls or
    values that are not finite, take no part, nor do rows without an id; only vectors of the
    same length are compared. Equal distances go to the smaller vec_id, and
    an id that repeats counts once per query. Queries that find too few are searched for in all buckets.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    path = work_path(spark, "neighbours")
    rows = (vectors.where(F.col("vec_id").isNotNull() & _usable("embedding"))
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
            .withColumn("key", F.xxhash64("vector")).withColumn("size", F.size("vector")))
    # A query's answer needs no more equal vectors than it has places, and one for the query itself.
    copies = F.row_number().over(Window.partitionBy("key").orderBy("vec_id"))
    (rows.select("vec_id", "key", "size", "vector").distinct().withColumn("copy", copies).where(F.col("copy") <= number + 1)
     .groupBy("key", "size").agg(F.first("vector").alias("vector"), F.collect_list("vec_id").alias("ids"))
     .select("key", "size", "vector", "ids").write.parquet(f"{path}/vectors"))
    distinct = spark.read.parquet(f"{path}/vectors")
    asking = rows.where(queries).select(F.col("vec_id").alias("query_id"), "key").distinct()
    searched = distinct.join(asking.select("key").distinct(), "key", "left_semi").select("key", "size", "vector")
    parts = 1 + distinct.count() // (100 * BUCKET_ROWS)
    _search(distinct, searched, number + 1, tables, probes, parts).write.parquet(f"{path}/found")
    found = spark.read.parquet(f"{path}/found")
    enough = found.groupBy("key").count().where(F.col("count") > number)
    rest = _search(distinct, searched.join(enough, "key", "left_anti"), number + 1, 1, 1 << 30, parts)
    found = found.join(enough.select("key"), "key", "left_semi").union(rest)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return (asking.join(found, "key").where("vec_id <> query_id").withColumn("rank", rank).where(F.col("rank") <= number)
            .select("query_id", "rank", "vec_id", "score"))


def corpus_neighbours(spark, folder: str) -> DataFrame:
    """The ten nearest rows of every hundredth of the folder's embeddings."""
    return nearest_neighbours(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
