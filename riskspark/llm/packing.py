"""Packs documents into as few token sequences of a fixed capacity as it can.

The plan is made over the histogram of lengths, which has at most `capacity`
entries for any corpus: best fit decides how many pieces of each length go to
which place of which sequences. Pieces then take the places planned for their
length in the order of their rank among pieces of that length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskspark.llm.tokens import token_pieces, tokenizer_path
from riskspark.session import ship_package, work_path

CAPACITY = 2048


def plan_sequences(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Places for all pieces, given how many there are of each length.

    Returns rows (length, first rank, number, first sequence, offset), in order of
    length and rank: the pieces of that length with these ranks go to consecutive
    sequences, each at `offset`. Longest pieces are placed first, each in the
    sequence with the least room that still takes it.
    """
    room: dict[int, list[tuple[int, int]]] = {}  # free tokens -> runs of sequences (first, number)
    free: list[int] = []
    opened, places = 0, []

    def put_back(left: int, first: int, number: int) -> None:
        if number and left:
            if left not in room:
                room[left] = []
                insort(free, left)
            room[left].append((first, number))

    for length in sorted(counts, reverse=True):
        rank, todo = 0, counts[length]
        while todo:
            at = bisect_left(free, length)
            if at < len(free):
                left = free[at]
                first, number = room[left].pop()
                if not room[left]:
                    del room[left], free[at]
            else:
                left, first, number = capacity, opened, -(-todo // (capacity // length))
                opened += number
            each = left // length
            full, rest = min(number, todo // each), 0
            if full < number:
                rest = todo - full * each
            for start, several, deep in ((first, full, each), (first + full, 1, rest)):
                for k in range(deep if several else 0):
                    places.append((length, rank, several, start, capacity - left + k * length))
                    rank += several
            put_back(left - each * length, first, full)
            if rest:
                put_back(left - rest * length, first + full, 1)
            put_back(left, first + full + bool(rest), number - full - bool(rest))
            todo -= full * each + rest
    return np.array(sorted(places), np.int64).reshape(-1, 5)


def pack_documents(docs: DataFrame, path: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Places of all documents' tokens: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    A document is its tokens and a closing id 0; a null or empty text is that id
    alone. Only documents longer than `capacity` are cut. With `with_ids` the
    ids follow as binary unsigned 32-bit integers. An empty table gives no rows;
    repeated rows are packed each by itself.
    """
    spark = docs.sparkSession
    ship_package(spark)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(capacity + 1, np.int64)
        task = TaskContext.get().partitionId()
        for pieces in token_pieces(batches, path, capacity):
            nth = []
            for length in pieces["length"]:
                nth.append(seen[length])
                seen[length] += 1
            if not with_ids:
                del pieces["ids"]
            yield pa.record_batch(pieces | {"task": [task] * len(nth), "nth": nth}, schema=arrow)

    fields = [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]
    fields += [("ids", pa.binary())] * with_ids
    arrow = pa.schema([*fields, ("task", pa.int32()), ("nth", pa.int64())])
    kinds = {pa.int64(): "long", pa.int32(): "int", pa.binary(): "binary"}
    folder = work_path(spark, "packing")
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
     .mapInArrow(cut, ", ".join(f"{f.name} {kinds[f.type]}" for f in arrow)).write.parquet(folder))
    pieces = spark.read.parquet(folder)

    # A piece's rank is its number in its task after all of that length in earlier tasks.
    per_task = pieces.groupBy("length", "task").agg(F.count("*").alias("number"))
    counts = {r["length"]: r["number"] for r in per_task.groupBy("length").agg(F.sum("number").alias("number")).collect()}
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = per_task.select("length", "task", F.coalesce(F.sum("number").over(earlier), F.lit(0)).alias("before"))
    plan = spark.sparkContext.broadcast(plan_sequences(counts, capacity))

    def seat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = plan.value
        lengths = np.searchsorted(places[:, 0], np.arange(capacity + 2))
        for batch in batches:
            length, rank = (batch[c].to_numpy() for c in ("length", "rank"))
            row = np.empty(len(length), np.int64)
            for value in np.unique(length):
                own = length == value
                own_places = places[lengths[value]:lengths[value + 1]]
                row[own] = lengths[value] + np.searchsorted(own_places[:, 1], rank[own], "right") - 1
            yield pa.record_batch({c: batch[c] for c in batch.schema.names if c != "rank"}
                                  | {"sequence_id": places[row, 3] + rank - places[row, 1], "offset": places[row, 4]})

    ranked = (pieces.join(before, ["length", "task"])
              .select(*(f[0] for f in fields), (F.col("nth") + F.col("before")).alias("rank")))
    return ranked.mapInArrow(seat, ranked.drop("rank").schema.add("sequence_id", "long").add("offset", "long"))


def pack_corpus(spark, folder: str) -> DataFrame:
    """Packs the folder's documents into sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_path("word_bpe_49k.json"))
