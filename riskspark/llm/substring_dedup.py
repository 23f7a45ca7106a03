"""Removes passages that an earlier document already holds.

A passage is a run of WINDOW words. Each run has one sampled phrase, the phrase
inside it with the smallest hash, so equal runs meet by equal phrases at a fraction
of the rows. Where phrases recur, the runs around them are compared in full, which
confirms the recurring passages and the first document of each. The passages of a
first document are compiled into an Aho-Corasick automaton, through which the documents
that repeat some of them are streamed to locate every occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.llm.words import Words, slices, span_hashes
from riskspark.session import ship_package, work_path

WINDOW = 50
SLICE_BYTES = 1 << 19  # of text at a time
MOST_WORDS = 1_000_000  # with a letter each in one automaton
PHRASE = 16


def phrase_keys(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each run of `window` words: its first word, its sampled phrase's hash; then the runs' offsets by text, and word hashes."""
    hashes = words.hashes()
    phrase = min(PHRASE, window)
    starts, runs = words.windows(window)
    at = np.arange(max(len(hashes) - phrase + 1, 0))
    lowest, width, span = span_hashes(hashes, at, at + phrase), 1, window - phrase + 1
    while width < span:
        step = min(width, span - width)
        lowest = np.minimum(lowest[:-step], lowest[step:]) if len(lowest) > step else lowest[:0]
        width += step
    return starts, lowest[starts], np.concatenate([[0], np.cumsum(runs)]), hashes


class PassageFinder:
    """An automaton of the passages of one document.

    Passages are cut into pieces of half a window, so that any window of a passage
    holds a whole piece; around each piece found, as many words as a
    window can take in are compared.
    """

    def __init__(self, passages: list[str], window: int = WINDOW):
        self.window, self.piece = window, window // 2
        self.codes: dict[str, str] = {}
        self.passages = ["".join(self.codes.setdefault(w, chr(len(self.codes) + 1 + 2048 * (len(self.codes) > 55000)))
                                 for w in p.split(" ")) for p in passages]
        places: dict[str, list[tuple[int, int]]] = {}
        for k, passage in enumerate(self.passages):
            for at in range(0, len(passage) - self.piece + 1, self.piece):
                places.setdefault(passage[at:at + self.piece], []).append((k, at))
        self.automaton = ahocorasick.Automaton()
        for piece, found in places.items():
            self.automaton.add_word(piece, found)
        self.automaton.make_automaton()

    def covered(self, words: list[str]) -> np.ndarray:
        """Which words lie in a window of a passage."""
        text = "".join([self.codes.get(w, "\0") for w in words])
        covered = np.zeros(len(words), bool)
        reach = self.window - self.piece
        for end, places in self.automaton.iter(text) if len(self.automaton) else ():
            start, end = end + 1 - self.piece, end + 1
            for k, at in places:
                if covered[max(start - reach, 0):end + reach].all():
                    break
                passage, left, right = self.passages[k], 0, 0
                while left < min(reach, start, at) and text[start - left - 1] == passage[at - left - 1]:
                    left += 1
                after = at + self.piece
                while right < min(reach, len(text) - end, len(passage) - after) and text[end + right] == passage[after + right]:
                    right += 1
                if left + self.piece + right >= self.window:
                    covered[start - left:end + right] = True
        return covered


def passage_groups(passages: list[str], window: int = WINDOW, most: int = MOST_WORDS) -> list[list[str]]:
    """The passages in groups of at most `most` words, since an automaton has a letter for each different word.

    Longer passages are cut into parts that overlap, so that every window lies in one of them.
    """
    groups, room = [[]], most
    for passage in passages:
        words = passage.split(" ")
        for start in range(0, max(len(words) - window + 1, 1), most - window + 1):
            part = words[start:start + most]
            if len(part) > room:
                groups.append([])
                room = most
            groups[-1].append(" ".join(part))
            room -= len(part)
    return groups


def _runs(flags: np.ndarray) -> list[dict]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return [{"start": int(a), "end": int(b)} for a, b in zip(edges[::2], edges[1::2])]


def _split(text: str) -> list[str]:
    return [w.decode() for w in text.encode().split()]


def repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Runs of words, counted from 0, that lie in passages of a document with a smaller id: doc_id, spans.

    Only documents with such runs have a row, and a list of lists of spans, which may
    overlap; an `end` of null stands for the end of the text. Rows without a doc_id take no part.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=SLICE_BYTES):
            words = Words(batch["text"])
            _, keys, first, hashes = phrase_keys(words, window)
            prints = b"".join(xxhash.xxh3_128_digest(hashes[a:b].tobytes()) for a, b in zip(words.first[:-1], words.first[1:]))
            prints = np.frombuffer(prints, np.int64).reshape(-1, 2)
            yield pa.record_batch({"doc_id": batch["doc_id"], "print_a": prints[:, 0], "print_b": prints[:, 1],
                                   "keys": pa.array([np.unique(keys[a:b]).view(np.int64) for a, b in zip(first[:-1], first[1:])], pa.list_(pa.int64()))})

    work = work_path(spark, "repeated_passages")
    docs.mapInArrow(profile, "doc_id long, print_a long, print_b long, keys array<long>").where("size(keys) > 0").write.parquet(f"{work}/profiles")
    profiles = spark.read.parquet(f"{work}/profiles")

    # Whole copies of an earlier text are passages from their first word to their last.
    firsts = profiles.groupBy("print_a", "print_b").agg(F.min("doc_id").alias("first"))
    copies = profiles.drop("keys").join(firsts, ["print_a", "print_b"]).where("doc_id > first").select("doc_id").distinct()
    originals = profiles.join(copies, "doc_id", "left_anti")
    phrases = originals.select("doc_id", F.explode("keys").alias("key"))
    recurring = phrases.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").select("key")
    wanted = phrases.join(recurring, "key").groupBy("doc_id").agg(F.collect_set("key").alias("keys"))
    docs.join(wanted, "doc_id").write.parquet(f"{work}/texts")
    texts = spark.read.parquet(f"{work}/texts")

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=SLICE_BYTES):
            words = Words(batch["text"])
            starts, keys, first, hashes = phrase_keys(words, window)
            chosen = np.zeros(len(keys), bool)
            for i, own in enumerate(batch["keys"]):
                chosen[first[i]:first[i + 1]] = np.isin(keys[first[i]:first[i + 1]], own.values.to_numpy().view(np.uint64))
            text = np.repeat(np.arange(len(first) - 1), np.diff(first))[chosen]
            starts = starts[chosen]
            yield pa.record_batch({"run": span_hashes(hashes, starts, starts + window).view(np.int64),
                                   "doc_id": batch["doc_id"].to_numpy()[text], "at": (starts - words.first[text]).astype(np.int32)})

    runs = texts.mapInArrow(windows, "run long, doc_id long, at int")
    known = runs.groupBy("run").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").drop("last")
    (runs.join(known, "run").groupBy("first", "doc_id").agg(F.collect_set(F.when(F.col("doc_id") == F.col("first"), F.col("at"))).alias("at"))
     .write.parquet(f"{work}/confirmed"))
    confirmed = spark.read.parquet(f"{work}/confirmed")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=SLICE_BYTES):
            passages = []
            for text, starts in zip(batch["text"].to_pylist(), batch["at"]):
                words = _split(text)
                starts = np.sort(starts.values.to_numpy())
                flags = np.zeros(len(words), bool)
                flags[starts[starts < len(words)]] = True
                passages.append([" ".join(words[r["start"]:r["end"] + window - 1]) for r in _runs(flags)])
            yield pa.record_batch({"first": batch["doc_id"], "passages": pa.array(passages, pa.list_(pa.string()))})

    passages = (confirmed.where("doc_id = first").select("doc_id", "at").join(texts.select("doc_id", "text"), "doc_id")
                .mapInArrow(cut, "first long, passages array<string>"))

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source, finders = None, []
        for batch in slices(batches, size=SLICE_BYTES):
            spans = []
            for i, text in enumerate(batch["text"].to_pylist()):
                if source is None or batch["passages"][i] != source:
                    source = batch["passages"][i]
                    finders = [PassageFinder(group, window) for group in passage_groups(source.as_py(), window)]
                words = _split(text)
                spans.append(_runs(np.any([finder.covered(words) for finder in finders], axis=0)))
            yield pa.record_batch({"doc_id": batch["doc_id"], "spans": pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))})

    found = (confirmed.where("doc_id > first").select("doc_id", "first").join(texts.select("doc_id", "text"), "doc_id")
             .join(passages, "first").select("doc_id", "text", "passages")
             .mapInArrow(locate, "doc_id long, spans array<struct<start: int, end: int>>"))
    whole = F.array(F.struct(F.lit(0).alias("start"), F.lit(None).cast("int").alias("end")))
    return (found.union(copies.select("doc_id", whole)).where("size(spans) > 0")
            .groupBy("doc_id").agg(F.collect_list("spans").alias("spans")))


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents without the words of passages that a document with a smaller id also holds.

    Adds `n_words`, the words of the text as it was, and `n_removed`. White space
    before a removed run stays; null texts stay null and have no words, and texts
    shorter than a window stay whole. Rows without a doc_id stay whole and take
    nothing from others. Rows that repeat an id are cut alike.
    """
    spans = repeated_spans(docs, window).select(F.col("doc_id").alias("_span_doc"), F.col("spans").alias("_spans"))
    docs = docs.drop("n_words", "n_removed")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=SLICE_BYTES):
            words = Words(batch["text"])
            removed = np.zeros(len(batch), np.int64)
            texts = batch["text"]
            changed: dict[int, str] = {}
            for i in np.flatnonzero(batch["_spans"].is_valid().to_numpy(zero_copy_only=False)).tolist():
                a, b = words.first[i], words.first[i + 1]
                if b - a < window:
                    continue
                gone = np.zeros(b - a, bool)
                for part in batch["_spans"][i].as_py():
                    for span in part:
                        gone[span["start"]:span["end"]] = True
                removed[i] = gone.sum()
                at, parts = words.offsets[i], []
                for run in _runs(gone):
                    parts.append(words.data[at:words.starts[a + run["start"]]].tobytes())
                    at = words.ends[a + run["end"] - 1]
                changed[i] = b"".join([*parts, words.data[at:words.offsets[i + 1]].tobytes()]).decode()
            if changed:
                texts = pa.array([changed.get(i, t) for i, t in enumerate(texts.to_pylist())], texts.type)
            columns = {c: texts if c == "text" else batch[c] for c in batch.schema.names if c != "_spans"}
            yield pa.record_batch(columns | {"n_words": words.counts, "n_removed": removed})

    joined = docs.join(spans, docs["doc_id"] == F.col("_span_doc"), "left").drop("_span_doc")
    return joined.mapInArrow(clean, docs.limit(0).schema.add("n_words", "long").add("n_removed", "long"))


def corpus_without_repeats(spark, folder: str) -> DataFrame:
    """Words, removed words and a checksum of what is left of each of the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    words = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
