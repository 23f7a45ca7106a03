"""Text quality from supervised embeddings of words and character n-grams.

Every word, pair of words and run of four bytes of a text is hashed to a bucket with a
learned vector; the mean of a text's vectors goes through a softmax layer. The
vectors are trained by stochastic gradient descent on a bounded sample of labelled
texts. A trained model scores any number of texts: both layers are linear, so
scoring adds one number per feature.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.llm.words import Words, mix, prepare_for_texts, slices, sums_per_text

BUCKET_BITS = 17
GRAM_BYTES = 4
SAMPLE_ROWS = 5_000
KEEP_SCORE = 0.7
SLICE_BYTES = 1 << 19  # of text at a time; its features take many times that
TRAINING_SLICE_BYTES = 1 << 18


def feature_buckets(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Buckets of the words, word pairs and byte runs of some texts, each with the texts' offsets in them.

    A word that follows itself is one and the same pair whatever the word, so
    that repetition can be learned from texts with other words.
    """
    words = Words(texts)
    hashes = words.hashes()
    pairs, runs = words.windows(2)
    joined = np.where(hashes[pairs] == hashes[pairs + 1], np.uint64(0), mix(hashes[pairs] * np.uint64(3) + hashes[pairs + 1]))
    data = words.data.astype(np.uint32)
    grams = np.zeros(len(data), np.uint32)
    for k in range(GRAM_BYTES):
        grams[:len(data) - k] |= data[k:] << np.uint32(8 * k)
    within = np.ones(len(data), bool)
    for k in range(1, GRAM_BYTES):
        ends = words.offsets[1:] - k
        within[ends[ends >= words.offsets[:-1]]] = False
    grams = (grams[within] * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)
    shift = np.uint64(64 - BUCKET_BITS)
    return [((hashes >> shift).astype(np.int64), words.first),
            ((joined >> shift).astype(np.int64), np.concatenate([[0], np.cumsum(runs)])),
            (grams.astype(np.int64), np.concatenate([[0], np.cumsum(within)])[words.offsets])]


class QualityModel:
    """Scores per feature bucket and a bias: what a trained model comes down to for two labels."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights, bias

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of label 1 for each text; texts without features get the bias alone."""
        features = feature_buckets(texts)
        total = sum(sums_per_text(self.weights[buckets], offsets) for buckets, offsets in features)
        number = sum(np.diff(offsets) for _, offsets in features)
        return 1 / (1 + np.exp(-(total / np.maximum(number, 1) + self.bias)))


def train_embeddings(texts: pa.Array, labels: np.ndarray, dimensions: int = 8, epochs: int = 6, rate: float = 0.5,
                     seed: int = 7) -> QualityModel:
    """Fits bucket vectors and the softmax layer on labelled texts (labels 0 and 1).

    Without texts of both labels there is nothing to learn and every text scores
    the smoothed share of label 1.
    """
    if len(set(labels.tolist())) < 2:
        return QualityModel(np.zeros(1 << BUCKET_BITS), float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1))))
    bags = []
    rows = pa.record_batch({"text": texts, "label": labels})
    for part in slices(iter([rows]), size=TRAINING_SLICE_BYTES):  # features take many times the texts' memory, so a slice at a time
        features = feature_buckets(part["text"])
        for i, label in enumerate(part["label"].to_pylist()):
            buckets, counts = np.unique(np.concatenate([b[at[i]:at[i + 1]] for b, at in features]), return_counts=True)
            if len(buckets):
                bags.append((buckets.astype(np.int32), (counts / counts.sum()).astype(np.float32)[:, None], label))
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / dimensions, 1 / dimensions, (1 << BUCKET_BITS, dimensions))
    layer, bias = np.zeros((2, dimensions)), np.zeros(2)
    steps, done = epochs * len(bags), 0
    for _ in range(epochs):
        for i in rng.permutation(len(bags)):
            buckets, shares, label = bags[i]
            mean = (vectors[buckets] * shares).sum(0)
            logits = layer @ mean + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[label] -= 1
            error *= rate * (1 - done / steps)
            # A text's features share its gradient; scaled by their number, as each moves only its own vector.
            vectors[buckets] -= shares * (layer.T @ error) / (shares * shares).sum()
            layer -= np.outer(error, mean)
            bias -= error
            done += 1
    return QualityModel(vectors @ (layer[1] - layer[0]), float(bias[1] - bias[0]))


def held_out(doc_id: str = "doc_id"):
    """Every fourth document by a checksum of its id, kept from training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Trains on at most `sample_rows` labelled documents, picked by a hash of their ids.

    Held-out documents, documents without a label and texts that are null take no
    part. Of an id labelled more than once the lowest label counts.
    """
    picked = (labels.where(F.col("quality").isin(0, 1) & ~held_out()).groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    sample = (docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(picked), "doc_id")
              .select("text", "quality", F.xxhash64("doc_id", "text").alias("order")).toArrow())
    sample = sample.sort_by("order").slice(0, sample_rows)
    return train_embeddings(sample["text"].combine_chunks(), sample["quality"].to_numpy().astype(np.int64))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The documents with a column `score`, the probability that their text is good.

    Null and empty texts get the score of a text without features.
    """
    spark = docs.sparkSession
    prepare_for_texts(spark)
    shared = spark.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=SLICE_BYTES):
            columns = {c: batch[c] for c in batch.schema.names if c != "score"}
            yield pa.record_batch(columns | {"score": shared.value.scores(batch["text"])})

    rest = docs.drop("score")
    return rest.mapInArrow(score, rest.limit(0).schema.add("score", "double"))


def corpus_quality(spark, folder: str) -> DataFrame:
    """Quality of all the folder's documents, learned from its labels."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))
