"""Log probabilities of texts under a byte-level model with partial matching.

The model predicts each byte from the longest context it knows, up to ORDER bytes.
A byte never seen there escapes to the next shorter context, where the bytes that the
longer one would have predicted are excluded. A word-count model with add-one
smoothing gives a base to compare with. Both learn from documents that are not held out.

Texts are scored as their words, A to Z in lower case, with one space between and an end.

No task holds the whole model. Texts are dealt into blocks, and each block lists the words
and byte sequences it has. Those are counted over the corpus and predicted once each, in
groups that end in the same two bytes, and go back to the blocks that asked for them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskspark.llm.words import Words, mix, slices, sums_per_text
from riskspark.session import ship_package, work_path

ORDER = 5
BLOCK_BYTES = 128 << 20  # of text in a block, which looks up each of its words and byte sequences once
BLOCK_KEYS = 4_000_000  # words and byte sequences after which a block ends early
TALLIED_AT_ONCE = 1_000_000
PREDICTED_AT_ONCE = 200_000
SLICE_BYTES = 1 << 19  # of text at a time; the arrays of its byte sequences take many times that
_END = 10
_GRAM, _WORD, _TEXT = range(3)  # kinds of row in a block, in the order in which they are read


def held_out(doc_id: str = "doc_id"):
    """Every seventh document by a checksum of its id, kept from training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 7 == 2, F.lit(False))


def symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Grams of ORDER + 1 bytes ending at each byte to predict, and the texts' offsets among them."""
    lines = [b" ".join((t or b"").lower().split()) for t in texts.cast(pa.binary()).to_pylist()]
    gap = bytes([_END]) * ORDER
    data = np.frombuffer(gap + b"".join(line + b"\n" + gap for line in lines), np.uint8).astype(np.uint64)
    grams = np.zeros(len(data), np.uint64)
    for k in range(ORDER + 1):
        grams[k:] |= data[:len(data) - k] << np.uint64(8 * k)
    lengths = np.array([len(line) + 1 for line in lines], np.int64)
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    at = np.arange(offsets[-1]) + np.repeat(ORDER * (1 + np.arange(len(lines))), lengths)
    return grams[at], offsets


class _Table:
    """Numbers by 64-bit key, in slots found by hash."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.bits = np.uint64(64 - max(int(np.ceil(np.log2(len(keys) + 1))) + 1, 4))
        size = 1 << (64 - int(self.bits))
        self.keys = np.full(size, np.uint64(2**64 - 1))
        self.values = np.zeros((size, values.shape[1]), np.float32)
        self.tries, left = 0, np.arange(len(keys))
        while len(left):
            slot = self.slot(keys[left], self.tries)
            free = self.keys[slot] == np.uint64(2**64 - 1)
            _, first = np.unique(slot[free], return_index=True)
            taken = np.flatnonzero(free)[first]
            self.keys[slot[taken]], self.values[slot[taken]] = keys[left[taken]], values[left[taken]]
            left = np.delete(left, taken)
            self.tries += 1

    def slot(self, keys: np.ndarray, step: int) -> np.ndarray:
        size = np.int64(1 << (64 - int(self.bits)))
        return ((mix(keys + np.uint64(1)) >> self.bits).astype(np.int64) + step) & (size - 1)

    def get(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which keys are known, and the slots of those that are."""
        slot = self.slot(keys, 0)
        found = self.keys[slot] == keys
        left = np.flatnonzero(~found & (self.keys[slot] != np.uint64(2**64 - 1)))
        for step in range(1, self.tries):
            if not len(left):
                break
            other = self.slot(keys[left], step)
            hit = self.keys[other] == keys[left]
            slot[left[hit]], found[left[hit]] = other[hit], True
            left = left[~hit & (self.keys[other] != np.uint64(2**64 - 1))]
        return found, slot


class PartialMatching:
    """A byte trie of contexts, frozen after training.

    Half a count of every branch goes to bytes that its context has not seen.

    Takes, for each context length from 0 to ORDER, the grams of context and next
    byte and their counts. Each gram's suffix must be known one length below.
    """

    def __init__(self, grams: list[np.ndarray], counts: list[np.ndarray]):
        self.branches, self.contexts = [], []
        for k, (own, times) in enumerate(zip(grams, counts)):
            context, where = np.unique(own >> np.uint64(8), return_inverse=True)
            total = np.bincount(where, times, len(context))
            kinds = np.bincount(where, minlength=len(context)).astype(float)
            if k:
                below, below_times = grams[k - 1], counts[k - 1]
                suffix = own & np.uint64((1 << (8 * k)) - 1)
                excluded = np.bincount(where, below_times[np.searchsorted(below, suffix)], len(context))
                shorter = np.searchsorted(last[0], context & np.uint64((1 << (8 * (k - 1))) - 1))
                new = last[2][shorter] - kinds  # kinds of byte that the shorter context adds
                rest = last[1][shorter] - excluded
            else:
                new = np.full(len(context), 256.0) - kinds
                rest = new
            with np.errstate(divide="ignore"):
                numbers = np.stack([np.log10(total), np.log10(kinds / 2), np.log10(np.maximum(rest, 1e-30)),
                                    np.log10(np.maximum(new / (2 if k else 1), 1e-30))], 1)
                numbers[new <= 0, 2:] = 0  # nothing is left there, so the way down costs nothing
            self.contexts.append(_Table(context, numbers))
            self.branches.append(_Table(own, np.log10(times - 0.5)[:, None]))
            last = context, total, kinds

    def log10(self, grams: np.ndarray) -> np.ndarray:
        """Log probability of the last byte of each gram of ORDER + 1 bytes after the others."""
        out = np.zeros(len(grams))
        todo, weight, escape = np.arange(len(grams)), np.zeros(len(grams)), np.zeros(len(grams))
        inside = np.zeros(len(grams), bool)  # whether a longer context was known
        for k in range(len(self.branches) - 1, -1, -1):
            own = grams[todo] & np.uint64((1 << (8 * k + 8)) - 1)
            known, slot = self.contexts[k].get(own >> np.uint64(8))
            numbers = self.contexts[k].values[slot]
            fresh = known & ~inside
            weight[fresh], escape[fresh] = numbers[fresh, 0], numbers[fresh, 1]
            seen, branch = self.branches[k].get(own)
            seen &= known
            out[todo[seen]] += self.branches[k].values[branch[seen], 0] - weight[seen]
            left = ~seen
            out[todo[left & known]] += (escape - weight)[left & known]
            weight, escape = np.where(known, numbers[:, 2], 0)[left], np.where(known, numbers[:, 3], 0)[left]
            todo, inside = todo[left], known[left]
        out[todo] -= np.where(inside, weight, np.log10(256))  # bytes never seen at all share what is left
        return out


class _Tally:
    """Distinct 64-bit keys and how often each is in texts to learn from."""

    def __init__(self) -> None:
        self.keys, self.times, self.waiting = np.zeros(0, np.uint64), np.zeros(0), []

    def add(self, keys: np.ndarray, learn: bool) -> None:
        counted = pc.value_counts(pa.array(keys))
        self.waiting.append((counted.field(0).to_numpy(), counted.field(1).to_numpy() * float(learn)))
        if sum(len(k) for k, _ in self.waiting) > TALLIED_AT_ONCE:
            self.merge()

    def merge(self) -> None:
        keys, times = zip((self.keys, self.times), *self.waiting)
        self.keys, where = np.unique(np.concatenate(keys), return_inverse=True)
        self.times, self.waiting = np.bincount(where, np.concatenate(times), len(self.keys)), []


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words and of its end, and the texts' offsets among them."""
    words = Words(texts, lower=True)
    return np.insert(words.hashes(), words.first[1:], np.uint64(_END)), words.first + np.arange(len(words.first))


def partial_matching(grams: np.ndarray, times: np.ndarray, pairs: tuple[np.ndarray, np.ndarray] | None = None) -> PartialMatching:
    """The model of some grams of ORDER + 1 bytes and their counts.

    If the grams are only those with certain last two bytes of context, `pairs` gives
    all two-byte grams of the corpus and their counts.
    """
    levels = []
    for k in range(ORDER + 1):
        longer, counts = pairs if pairs is not None and k < 2 else (grams, times)
        own, where = np.unique(longer & np.uint64((1 << (8 * k + 8)) - 1), return_inverse=True)
        levels.append((own, np.bincount(where, counts, len(own))))
    return PartialMatching([own for own, _ in levels], [counts for _, counts in levels])


def _blocks(docs: DataFrame, path: str) -> DataFrame:
    """Writes and returns texts dealt into blocks, with a row for each gram and word of a block."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size, tallies, kinds = TaskContext.get().partitionId() << 32, 0, (_Tally(), _Tally()), None

        def rows(kind: int, n: int, **columns) -> pa.RecordBatch:
            given = {"block": np.full(n, block), "kind": np.full(n, kind, np.int8)} | columns
            return pa.record_batch({c: given.get(c, pa.nulls(n, t)) for c, t in kinds.items()})

        def counted() -> Iterator[pa.RecordBatch]:
            for kind, tally in enumerate(tallies):
                tally.merge()
                for at in range(0, len(tally.keys), 100_000):
                    keys, times = tally.keys[at:at + 100_000], tally.times[at:at + 100_000]
                    yield rows(kind, len(keys), key=keys.view(np.int64), times=times.astype(np.int64))

        for batch in slices(batches, size=SLICE_BYTES):
            kinds = {"block": pa.int64(), "kind": pa.int8(), "key": pa.int64(), "times": pa.int64(),
                     "doc_id": batch["doc_id"].type, "text": batch["text"].type}
            yield rows(_TEXT, len(batch), doc_id=batch["doc_id"], text=batch["text"])
            for learn in (True, False):
                texts = batch["text"].filter(pc.equal(batch["learn"], learn))
                if len(texts):
                    tallies[_GRAM].add(symbols(texts)[0], learn)
                    tallies[_WORD].add(tokens(texts)[0], learn)
            size += batch["text"].nbytes
            if size > BLOCK_BYTES or len(tallies[_GRAM].keys) + len(tallies[_WORD].keys) > BLOCK_KEYS:
                yield from counted()
                block, size, tallies = block + 1, 0, (_Tally(), _Tally())
        if size:
            yield from counted()

    schema = docs.sparkSession.createDataFrame([], "block long, kind byte, key long, times long").schema
    for column in docs.select("doc_id", "text").schema:
        schema = schema.add(column.name, column.dataType)
    docs.mapInArrow(deal, schema).write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.parquet(path)


def _predicted(counts: DataFrame) -> DataFrame:
    """The log probability of the last byte of every gram, learned from the counts of all grams."""
    spark = counts.sparkSession
    pairs = (counts.where("times > 0").groupBy(F.col("key").bitwiseAND(F.lit(0xFFFF)).alias("pair"))
             .agg(F.sum("times").alias("times")).toArrow())  # 65,536 at most
    pairs = spark.sparkContext.broadcast((pairs["pair"].to_numpy().astype(np.uint64), pairs["times"].to_numpy().astype(float)))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def scored(grams: np.ndarray, times: np.ndarray) -> pa.RecordBatch:
            model = partial_matching(grams[times > 0], times[times > 0], pairs.value)
            return pa.record_batch({"key": grams.view(np.int64), "value": model.log10(grams).astype(np.float32).astype(float)})

        grams, times, waiting, size = np.zeros(0, np.uint64), np.zeros(0), [], 0
        for batch in batches:
            waiting.append((batch["key"].to_numpy().view(np.uint64), batch["times"].to_numpy().astype(float)))
            size += len(batch)
            if size > PREDICTED_AT_ONCE:
                grams, times = (np.concatenate(c) for c in zip((grams, times), *waiting))
                ending = (grams >> np.uint64(8)) & np.uint64(0xFFFF)
                whole = int(np.searchsorted(ending, ending[-1]))  # the last ending may go on in the next batch
                if whole:
                    yield scored(grams[:whole], times[:whole])
                grams, times, waiting, size = grams[whole:], times[whole:], [], 0
        grams, times = (np.concatenate(c) for c in zip((grams, times), *waiting))
        if len(grams):
            yield scored(grams, times)

    ending = F.shiftright("key", 8).bitwiseAND(F.lit(0xFFFF))
    return counts.withColumn("ending", ending).repartition("ending").sortWithinPartitions("ending").mapInArrow(predict, "key long, value double")


class _Lookup:
    """Values by 64-bit key."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.values = keys[order], values[order]

    def get(self, keys: np.ndarray) -> np.ndarray:
        coded = pc.dictionary_encode(pa.array(keys))
        return self.values[np.searchsorted(self.keys, coded.dictionary.to_numpy())][coded.indices.to_numpy()]


def _scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of each text, from rows of whole blocks in which grams and words come first."""
    waiting, lookups = ([], []), None
    for batch in batches:
        kind, block = batch["kind"].to_numpy(), batch["block"].to_numpy()
        edges = np.flatnonzero((kind[1:] != kind[:-1]) | (block[1:] != block[:-1])) + 1
        for start, end in zip([0, *edges], [*edges, len(batch)]):
            rows = batch.slice(start, end - start)
            if start == end:
                continue
            if kind[start] != _TEXT:
                if lookups is not None:
                    waiting, lookups = ([], []), None
                waiting[kind[start]].append((rows["key"].to_numpy().view(np.uint64), rows["value"].to_numpy()))
                continue
            if lookups is None:
                lookups = [_Lookup(*(np.concatenate(c) for c in zip(*w))) for w in waiting]
                waiting = ([], [])
            for texts in slices([rows], size=SLICE_BYTES):
                grams, of_grams = symbols(texts["text"])
                words, of_words = tokens(texts["text"])
                times = lookups[_WORD].get(words)
                yield pa.record_batch({
                    "doc_id": texts["doc_id"], "n_tokens": np.diff(of_words), "n_known": sums_per_text((times > 0).astype(np.int64), of_words),
                    "weight": sums_per_text(np.log10(times + 1), of_words), "score": sums_per_text(lookups[_GRAM].get(grams), of_grams)})


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Scores of all `docs` under models of those rows for which `learn` holds.

    Gives doc_id, n_tokens (words and one end), n_known (those that the learned rows have),
    train_tokens, base_score and score, both log10 probabilities. Null and empty texts
    are an end alone. Without rows to learn from all bytes and words are alike new. Repeated
    rows are scored each by itself.
    """
    spark = docs.sparkSession
    ship_package(spark)
    path = work_path(spark, "language_model")
    blocks = _blocks(docs.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learn")), f"{path}/blocks")
    asked = blocks.where(F.col("kind") < _TEXT).select("block", "kind", "key", "times")
    asked.groupBy("kind", "key").agg(F.sum("times").alias("times")).write.parquet(f"{path}/counts")
    counts = spark.read.parquet(f"{path}/counts")
    words = counts.where(F.col("kind") == _WORD)
    total, distinct = words.agg(F.coalesce(F.sum("times"), F.lit(0)), F.count_if(F.col("times") > 0)).first()
    values = (_predicted(counts.where(F.col("kind") == _GRAM).select("key", "times")).select(F.lit(_GRAM).cast("byte").alias("kind"), "key", "value")
              .union(words.select("kind", "key", F.col("times").cast("double"))))
    answers = asked.join(values, ["kind", "key"]).select("block", "kind", "key", "value")
    texts = blocks.where(F.col("kind") == _TEXT).select("block", "kind", "doc_id", "text")
    schema = docs.select("doc_id").schema
    for name, kind in (("n_tokens", "long"), ("n_known", "long"), ("weight", "double"), ("score", "double")):
        schema = schema.add(name, kind)
    scores = (answers.unionByName(texts, allowMissingColumns=True).repartition("block").sortWithinPartitions("block", "kind")
              .mapInArrow(_scored, schema))
    return scores.select("doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
                         (F.col("weight") - F.col("n_tokens") * F.log10(F.lit(float(total + distinct + 1)))).alias("base_score"), "score")


def corpus_scores(spark, folder: str) -> DataFrame:
    """Scores of all the folder's documents, learned from those that are not held out."""
    scores = score_texts(spark.read.parquet(f"{folder}/documents.parquet"), ~held_out())
    return scores.select("doc_id", held_out().alias("held_out"), *(c for c in scores.columns if c != "doc_id"))
