"""Hard negatives for contrastive training: rows of another label that lie close to an anchor.

Scores are exact integer inner products of quantised vectors. For every eight
dimensions an anchor has a table with the sum of each subset of its entries; the bits of
equal weight of a candidate's eight entries name the subset. Adding up the looked-up sums,
shifted by the weight of their bits, gives the whole product without multiplying.

Candidates are dealt by their id into blocks, and so are anchors. Every block of
anchors meets every block of candidates in a task of bounded size, which returns only
its best rows, so neither a common label nor the number of anchors fills a task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskspark.llm.vectors import has_only, matrix
from riskspark.session import ship_package, work_path

SCALE = 256
LARGEST = 1 << 20  # quantised entries stay below it, so that no score overflows
POSITIVES = 5
NEGATIVES = 10
SHARE_OF_POSITIVE = (30, 90)  # percent
CANDIDATE_ROWS = 4_096
ANCHOR_ROWS = 4_096
_ANCHORS_AT_ONCE = 64


def bit_planes(vectors: np.ndarray) -> np.ndarray:
    """Bytes (plane, group of eight dimensions, row) of the entries' two's complement bits; the last plane is the sign."""
    width = int(max(vectors.max(), -1 - vectors.min())).bit_length() + 1
    return np.stack([np.packbits((vectors >> k & 1).astype(np.uint8), axis=1, bitorder="little").T for k in range(width)])


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Sums (group of eight dimensions, subset, anchor) of the anchors' entries that each byte names."""
    padded = np.pad(anchors.astype(np.int64), [(0, 0), (0, -anchors.shape[1] % 8)])
    groups = padded.T.reshape(-1, 8, len(anchors))
    sums = np.zeros((len(groups), 256, len(anchors)), np.int64)
    for bit in range(8):
        sums[:, 1 << bit:2 << bit] = sums[:, :1 << bit] + groups[:, bit, None]
    return sums


def scores(planes: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Inner products (row, anchor) by looking subsets up."""
    shape = planes.shape[2], sums.shape[2]
    total, found = np.zeros(shape, np.int64), np.empty(shape, np.int64)
    for k in range(len(planes) - 1, -1, -1):
        total += total
        for table, subsets in zip(sums, planes[k]):
            np.take(table, subsets, axis=0, out=found)
            if k == len(planes) - 1:
                total -= found
            else:
                total += found
    return total


def _columns(candidates: np.ndarray, anchors: np.ndarray):
    """Scores of all candidates with each anchor in turn."""
    if len(candidates) and len(anchors):
        planes = bit_planes(candidates)
        for start in range(0, len(anchors), _ANCHORS_AT_ONCE):
            yield from scores(planes, subset_sums(anchors[start:start + _ANCHORS_AT_ONCE])).T


def _cell(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and vectors in the order of ids, so that a stable sort by score leaves ties to the smaller id."""
    rows = rows.sort_by("vec_id")
    return rows["vec_id"].to_numpy(), rows["label"].to_numpy(), matrix(rows["vector"])


def _positives(number: int):
    def best(candidates: pa.Table, anchors: pa.Table) -> pa.Table:
        out = [np.zeros((3, 0), np.int64)]
        if len(candidates) and len(anchors):
            ids, labels, vectors = _cell(candidates)
            anchor_ids, anchor_labels, anchor_vectors = _cell(anchors)
            for label in np.unique(anchor_labels):
                same, asking = labels == label, anchor_labels == label
                for anchor, score in zip(anchor_ids[asking], _columns(vectors[same], anchor_vectors[asking])):
                    first = np.argsort(-score, kind="stable")[:number + 1]
                    first = first[ids[same][first] != anchor][:number]
                    out.append(np.stack([np.full(len(first), anchor), ids[same][first], score[first]]))
        return pa.table(list(np.concatenate(out, 1)), names=["anchor_id", "positive_id", "positive_score"])
    return best


def _negatives(number: int, low: int, high: int):
    def best(candidates: pa.Table, anchors: pa.Table) -> pa.Table:
        out = [np.zeros((5, 0), np.int64)]
        if len(candidates) and len(anchors):
            ids, labels, vectors = _cell(candidates)
            asked = dict(zip(anchors["vec_id"].to_pylist(), anchors["positives"].to_pylist()))
            anchor_ids, anchor_labels, anchor_vectors = _cell(anchors.select(["vec_id", "label", "vector"]))
            for anchor, label, score in zip(anchor_ids, anchor_labels, _columns(vectors, anchor_vectors)):
                other = np.flatnonzero(labels != label)
                order = other[np.argsort(-score[other], kind="stable")]
                falling = -100 * score[order]
                for positive in asked[anchor]:
                    start = np.searchsorted(falling, -high * positive["positive_score"])
                    end = np.searchsorted(falling, -low * positive["positive_score"], "right")
                    rows = order[start:min(end, start + number)]
                    out.append(np.stack([np.full(len(rows), anchor), np.full(len(rows), positive["positive_id"]), ids[rows],
                                         np.full(len(rows), positive["positive_score"]), score[rows]]))
        return pa.table(list(np.concatenate(out, 1)), names=["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])
    return best


def mine_hard_negatives(vectors: DataFrame, anchors: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                        share: tuple[int, int] = SHARE_OF_POSITIVE, scale: int = SCALE) -> DataFrame:
    """Hard negatives of the rows that `anchors` marks: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    `vectors` has vec_id, embedding and label. An entry x becomes floor(scale * x). An anchor's positives are
    the best `positives` other rows of its label; a positive's negatives are the best rows of other labels whose score lies
    within `share` percent of the positive's. Equal scores go to the smaller vec_id. A positive without such rows, as
    when its score is negative, has none. Rows without an id or label take no part, nor do vectors that are null or
    empty, hold nulls or values that aren't finite, or entries of 2**20 / scale or more. Of rows that repeat an id the one with the
    smallest label and vector counts; only vectors of the same length are compared.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    path = work_path(spark, "hard_negatives")
    usable = has_only("embedding", lambda x: ~F.isnan(x) & (F.abs(x.cast("double")) < LARGEST / scale))
    quantised = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int"))
    (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable)
     .select(F.col("vec_id").cast("long").alias("vec_id"), F.struct(F.col("label").cast("long").alias("label"), quantised.alias("vector"),
                                                                    F.coalesce(anchors, F.lit(False)).alias("asks")).alias("row"))
     .groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*", F.size("row.vector").alias("size"))
     .write.parquet(f"{path}/rows"))
    rows = spark.read.parquet(f"{path}/rows")
    sizes = rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks, anchor_blocks = (1 + n // most for n, most in zip(sizes, (CANDIDATE_ROWS, ANCHOR_ROWS)))
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    anchor_block = F.pmod(F.xxhash64(F.lit(1), "vec_id"), F.lit(anchor_blocks)).cast("int")
    cell = ["block", "anchor_block", "size"]

    def dealt(frame: DataFrame, own: str, place: Column, other: str, others: int) -> DataFrame:
        return frame.drop("asks").withColumn(own, place).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    candidates = dealt(rows, "block", block, "anchor_block", anchor_blocks).groupBy(*cell)
    asking = rows.where("asks")
    found = candidates.cogroup(dealt(asking, "anchor_block", anchor_block, "block", blocks).groupBy(*cell)).applyInArrow(
        _positives(positives), "anchor_id long, positive_id long, positive_score long")
    best = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id"))
    (found.withColumn("place", best).where(F.col("place") <= positives)
     .groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
     .join(asking, "vec_id").write.parquet(f"{path}/anchors"))
    asking = spark.read.parquet(f"{path}/anchors")
    found = candidates.cogroup(dealt(asking, "anchor_block", anchor_block, "block", blocks).groupBy(*cell)).applyInArrow(
        _negatives(negatives, *share),
        "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    return (found.withColumn("rank", rank).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
