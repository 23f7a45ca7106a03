"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

Documents are sets of hashed n-grams in one global order, n-grams that many documents
share last. Two similar sets must share some of their first n-grams, and
the more of them the closer their sizes are, so candidates meet there. Candidate sets
are laid out as a prefix tree with the common n-grams at its root, where a
probing set counts each shared path once and leaves a branch as soon as what
remains of it is too short. Similar documents form groups by connected components.

Exact copies of a set take part once. In a group of near copies every document is
first compared with one other; only documents that are still in different groups
are paired afterwards, so large groups never turn into all their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskspark.llm.components import connected_components
from riskspark.llm.words import Words, prepare_for_texts, slices, span_hashes
from riskspark.session import work_path

NGRAM_WORDS = 5
MIN_SIMILARITY = 80  # percent
# The order knows this many of the most frequent n-grams; it may be any order, so the number changes no result.
FREQUENT_NGRAMS = 100_000
PARITY_BITS = 1024
SLICE_BYTES = 1 << 18  # of text at a time; the arrays of its n-grams take many times that
_COUNTED_AT_ONCE = 1_000_000


class NgramOrder:
    """Turns n-gram hashes into numbers whose order puts frequent n-grams last."""

    def __init__(self, hashes: np.ndarray, counts: np.ndarray):
        by_hash = np.argsort(hashes)
        self.hashes = np.append(hashes[by_hash], np.uint64(2**64 - 1))
        self.classes = np.append(np.log2(np.maximum(counts[by_hash], 1)).astype(np.uint64).clip(1, 31), np.uint64(0))

    def ranked(self, hashes: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.hashes, hashes)
        return (hashes >> np.uint64(5)) | (np.where(self.hashes[at] == hashes, self.classes[at], np.uint64(0)) << np.uint64(59))


def ngram_hashes(texts: pa.Array, size: int = NGRAM_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-grams of some texts, A to Z in lower case, and the texts' offsets in them.

    A text with fewer words than an n-gram has its whole sequence as one.
    """
    words = Words(texts, lower=True)
    short = np.where(words.counts < size, words.counts, size)
    runs = np.where(words.counts > 0, words.counts - short + 1, 0)
    starts = np.repeat(words.first[:-1] - (np.cumsum(runs) - runs), runs) + np.arange(runs.sum())
    return span_hashes(words.hashes(), starts, starts + np.repeat(short, runs)), np.concatenate([[0], np.cumsum(runs)])


def needed_overlap(a, b, similarity: int):
    """Smallest number of shared n-grams at which sets of sizes a and b are similar."""
    return -(-similarity * (a + b) // (100 + similarity))


def prefix_length(n, similarity: int):
    """How many first n-grams of a set of size n hold at least one that any similar set shares."""
    return n - -(-similarity * n // 100) + 1


def parity_bits(ngrams: np.ndarray) -> np.ndarray:
    """PARITY_BITS bits, each telling whether an odd number of the set's n-grams falls on it."""
    odd = np.bincount((ngrams & np.uint64(PARITY_BITS - 1)).astype(np.int64), minlength=PARITY_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def trie_matches(probe: np.ndarray, members: list[np.ndarray], similarity: int) -> list[bool]:
    """Which ordered sets are similar to the ordered set `probe`.

    The sets, read from their frequent end, are visited in the order of a prefix
    tree's leaves. Overlaps counted along a path hold for all sets below it.
    """
    found = [False] * len(members)
    probe_set = np.sort(probe)
    paths = [m[::-1] for m in members]
    path, overlap = np.zeros(0, np.uint64), np.zeros(1, np.int64)
    for i in sorted(range(len(paths)), key=lambda i: paths[i].astype(">u8").tobytes()):
        new, need = paths[i], needed_overlap(len(probe), len(paths[i]), similarity)
        if not len(new) or need > min(len(probe), len(new)):
            continue
        common = min(len(path), len(new))
        differs = np.flatnonzero(path[:common] != new[:common])
        depth = int(differs[0]) if len(differs) else common
        if overlap[depth] + min(len(new) - depth, len(probe) - overlap[depth]) < need:
            continue
        rest = new[depth:]
        shared = probe_set[np.minimum(np.searchsorted(probe_set, rest), len(probe_set) - 1)] == rest
        overlap = np.concatenate([overlap[:depth + 1], overlap[depth] + np.cumsum(shared)])
        path = new
        found[i] = bool(overlap[-1] >= need)
    return found


def _profiles(docs: DataFrame) -> DataFrame:
    """Per document the size and fingerprint of its set; and, in rows of their own, how often frequent n-grams occur."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0

        def counted() -> pa.RecordBatch:
            found, times = np.unique(np.concatenate(waiting or [np.zeros(0, np.uint64)]), return_counts=True)
            often = times > 2
            n = int(often.sum())
            nothing = pa.nulls(n, pa.int64())
            return pa.record_batch([nothing, nothing, nothing, nothing, pa.array(found[often].view(np.int64)), pa.array(times[often])], names=names)

        for batch in slices(batches, size=SLICE_BYTES):
            hashes, first = ngram_hashes(batch["text"])
            sets = [np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:])]
            prints = np.frombuffer(b"".join(xxhash.xxh3_128_digest(s.tobytes()) for s in sets), np.int64).reshape(-1, 2)
            nothing = pa.nulls(len(sets), pa.int64())
            yield pa.record_batch([batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()), pa.array(prints[:, 0]),
                                   pa.array(prints[:, 1]), nothing, nothing], names=names)
            waiting += sets
            size += len(hashes)
            if size > _COUNTED_AT_ONCE:
                yield counted()
                waiting, size = [], 0
        yield counted()

    names = ["doc_id", "n", "print_a", "print_b", "ngram", "times"]
    path = work_path(docs.sparkSession, "ngram_profiles")
    docs.mapInArrow(scan, ", ".join(f"{c} long" for c in names)).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def _frequent(profiles: DataFrame) -> NgramOrder:
    top = (profiles.where("ngram IS NOT NULL").groupBy("ngram").agg(F.sum("times").alias("times"))
           .orderBy(F.desc("times"), "ngram").limit(FREQUENT_NGRAMS).toArrow())
    return NgramOrder(top["ngram"].to_numpy().astype(np.int64).view(np.uint64), top["times"].to_numpy())


def _similar_pairs(pairs: DataFrame, docs: DataFrame, order, similarity: int, path: str) -> DataFrame:
    """Writes and returns those pairs (a, b) whose sets are similar. Only their documents are made into sets."""
    spark = docs.sparkSession
    pairs.write.parquet(f"{path}/candidates")
    pairs = spark.read.parquet(f"{path}/candidates")

    def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=SLICE_BYTES):
            hashes, first = ngram_hashes(batch["text"])
            ranked = order.value.ranked(hashes)
            yield pa.record_batch({"doc_id": batch["doc_id"], "ngrams": [np.unique(ranked[a:b]).tobytes() for a, b in zip(first[:-1], first[1:])]})

    involved = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    docs.join(involved, "doc_id").mapInArrow(whole_sets, "doc_id long, ngrams binary").write.parquet(f"{path}/sets")
    sets = spark.read.parquet(f"{path}/sets")

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = batch["a"].to_numpy(), batch["b"].to_numpy()
            kept = np.zeros(len(a), bool)
            edges = [0, *(np.flatnonzero(a[1:] != a[:-1]) + 1).tolist(), len(a)]
            for start, end in zip(edges[:-1], edges[1:]):
                if end > start:
                    members = [np.frombuffer(batch["set_b"][i].as_py(), np.uint64) for i in range(start, end)]
                    kept[start:end] = trie_matches(np.frombuffer(batch["set_a"][start].as_py(), np.uint64), members, similarity)
            yield pa.record_batch({"a": a[kept], "b": b[kept]})

    rows = (pairs.join(sets.select(F.col("doc_id").alias("b"), F.col("ngrams").alias("set_b")), "b")
            .join(sets.select(F.col("doc_id").alias("a"), F.col("ngrams").alias("set_a")), "a").sortWithinPartitions("a"))
    rows.select("a", "b", "set_a", "set_b").mapInArrow(confirm, "a long, b long").write.parquet(f"{path}/links")
    return spark.read.parquet(f"{path}/links")


def near_duplicates(docs: DataFrame, similarity: int = MIN_SIMILARITY) -> DataFrame:
    """Each document with the size of its n-gram set and its group: doc_id, n_shingles, component_id.

    `component_id` is the smallest doc_id that links of at least `similarity`
    percent reach. Null texts, and texts without words, have an empty set and a
    group of their own. Rows without a doc_id join no group and get a null one. Rows that
    repeat a doc_id give a row each; links of any of them count for the id.
    """
    spark = docs.sparkSession
    prepare_for_texts(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    profiles = _profiles(docs)
    order = spark.sparkContext.broadcast(_frequent(profiles))
    own = profiles.where("ngram IS NULL")
    copies = (own.where("n > 0 AND doc_id IS NOT NULL").groupBy("print_a", "print_b").agg(F.min("doc_id").alias("first")))
    same = (own.where("n > 0 AND doc_id IS NOT NULL").join(copies, ["print_a", "print_b"]).groupBy("doc_id", "first").agg(F.max("n").alias("n")))

    def first_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()
        for batch in slices(batches, size=SLICE_BYTES):
            hashes, first = ngram_hashes(batch["text"])
            ranked = order.value.ranked(hashes)
            ids, starts, lengths = [], [], []
            for doc_id, a, b in zip(batch["doc_id"].to_numpy(zero_copy_only=False), first[:-1], first[1:]):
                ngrams = np.unique(ranked[a:b])
                mark = xxhash.xxh3_128_digest(ngrams.tobytes())
                if a == b or mark in seen:
                    continue
                seen.add(mark)
                starts.append(ngrams[:prefix_length(len(ngrams), similarity)])
                ids.append(doc_id)
                lengths.append(len(starts[-1]))
            if ids:
                yield pa.record_batch({"ngram": np.concatenate(starts).view(np.int64), "doc_id": np.repeat(np.array(ids, np.int64), lengths)})

    known = docs.where("doc_id IS NOT NULL")
    by_ngram = Window.partitionBy("ngram")
    shared = (known.mapInArrow(first_ngrams, "ngram long, doc_id long")
              .withColumn("docs", F.count("*").over(by_ngram)).where("docs > 1"))
    shared = shared.join(same, "doc_id").groupBy("ngram", F.col("first").alias("doc")).agg(F.max("n").alias("n"))
    path = work_path(spark, "shared_ngrams")
    shared.withColumn("docs", F.count("*").over(by_ngram)).where("docs > 1").write.parquet(path)
    shared = spark.read.parquet(path)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=SLICE_BYTES):
            hashes, first = ngram_hashes(batch["text"])
            ranked = order.value.ranked(hashes)
            sets = [np.unique(ranked[a:b]) for a, b in zip(first[:-1], first[1:])]
            last = [int(x[prefix_length(len(x), similarity) - 1]) >> 1 if len(x) else 0 for x in sets]
            yield pa.record_batch({"doc": batch["doc_id"], "last": pa.array(last, pa.int64()),
                                   "bits": pa.array([parity_bits(x) for x in sets], pa.list_(pa.int64()))})

    # `met` of a set's first n-grams are first n-grams of others too; `rest` counts the n-grams after them, `last` ends them.
    work = work_path(spark, "ngram_links")
    known.mapInArrow(describe, "doc long, last long, bits array<long>").write.parquet(f"{work}/described")
    described = spark.read.parquet(f"{work}/described").groupBy("doc").agg(F.max(F.struct("last", "bits")).alias("own")).select("doc", "own.*")
    shared = (shared.join(shared.groupBy("doc").agg(F.count("*").alias("met")), "doc")
              .withColumn("rest", F.expr(f"({similarity} * n + 99) div 100 - 1")))

    # Of two sets, the one whose first n-grams end earlier shares no more than those that it has met, of which
    # both count, and all of its rest. And as many n-grams at least are in one set alone as parity bits differ.
    need = f"({similarity} * (n_a + n_b) + {99 + similarity}) div {100 + similarity}"
    room = "IF(last_a <= last_b, rest_a, rest_b)"
    differing = " + ".join(f"bit_count(bits_a[{k}] ^ bits_b[{k}])" for k in range(PARITY_BITS // 64))
    possible = (f"100 * least(n_a, n_b) >= {similarity} * greatest(n_a, n_b) AND {need} <= {room} + IF(last_a <= last_b, met_a, met_b) "
                f"AND {differing} <= n_a + n_b - 2 * ({need})")

    def sided(frame: DataFrame, side: str, *keep: str) -> DataFrame:
        return frame.select(*keep, *(F.col(c).alias(f"{c}_{side}") for c in frame.columns if c not in keep))

    # First each document with the one it shares most with, of those that lead a group of sharers. The one
    # that has least of its own leads: among copies with changes of their own that is their origin.
    lead = F.max(F.struct((F.col("met") / (F.col("n") - F.col("rest"))).alias("share"), F.xxhash64("doc").alias("place"), "doc")).over(by_ngram)
    most = F.row_number().over(Window.partitionBy("doc_b").orderBy(F.desc("count"), "doc_a"))
    stars = (shared.select("doc", lead["doc"].alias("lead")).where("doc <> lead")
             .groupBy(F.col("lead").alias("doc_a"), F.col("doc").alias("doc_b")).count().withColumn("most", most).where("most = 1"))
    facts = shared.select("doc", "n", "met", "rest").distinct().join(described, "doc")
    stars = stars.join(sided(facts, "a"), "doc_a").join(sided(facts, "b"), "doc_b").where(possible)
    links = _similar_pairs(stars.select(F.col("doc_a").alias("a"), F.col("doc_b").alias("b")), known, order, similarity, f"{work}/first")
    groups = connected_components(links)

    # Then all pairs that are still apart and can be similar.
    apart = (shared.join(groups, F.col("doc") == F.col("node"), "left")
             .select("ngram", "doc", "n", "met", "rest", F.coalesce("component", "doc").alias("component"))
             .withColumn("low", F.min("component").over(by_ngram)).withColumn("high", F.max("component").over(by_ngram))
             .where("low < high").drop("low", "high").join(described, "doc"))
    rest = (sided(apart, "a", "ngram").join(sided(apart, "b", "ngram"), "ngram")
            .where("doc_a < doc_b AND component_a <> component_b").where(possible)
            .groupBy("doc_a", "doc_b", F.expr(f"{need} - {room}").alias("enough")).count().where("count >= enough")
            .select(F.col("doc_a").alias("a"), F.col("doc_b").alias("b")))
    more = _similar_pairs(rest, known, order, similarity, f"{work}/rest")
    # Rows that repeat an id with other texts tie their groups together.
    member = same.groupBy("doc_id").agg(F.min("first").alias("first"), F.max("first").alias("last"))
    repeats = same.join(member.where("first < last").select("doc_id", F.col("first").alias("b")), "doc_id").select(F.col("first").alias("a"), "b")
    groups = connected_components(links.union(more).union(repeats))
    member = (member
              .join(groups, F.col("first") == F.col("node"), "left")
              .select("doc_id", F.coalesce("component", "first").alias("component_id")))
    return (own.select("doc_id", F.col("n").alias("n_shingles")).join(member, "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def corpus_near_duplicates(spark, folder: str) -> DataFrame:
    """Groups of documents that share 80 percent of their five-word n-grams."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
