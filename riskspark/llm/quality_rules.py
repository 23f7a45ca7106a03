"""Rule-based text quality: repetition counts and divergence from the language's usual text.

A text whose mix of characters, or of its language's most common words, lies far
from that of the whole corpus in that language is hardly prose in it: shouting,
symbol noise, tables, lists and word salad. Every language has a reference of its own. Distances are Jensen-Shannon distances
between histograms (0: alike, 1: nothing in common).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from riskspark.llm.words import IS_SPACE, Words, mix, slices, span_hashes, sums_per_text
from riskspark.session import ship_package, work_path

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
COMMON_WORDS = 30
MAX_CHARACTER_DISTANCE = 0.25
MAX_WORD_DISTANCE = 0.37
# A language's texts are compared with its usual text only if they have this many words together: with fewer, chance
# alone moves the shares of common words by some hundredths, and a single odd text could set them.
REFERENCE_WORDS = 10_000
_COUNTED_AT_ONCE = 4_000_000

CHARACTER_CLASSES = ("small letter", "capital letter", "digit", "sentence mark", "other mark", "space", "beyond ASCII")
_CLASS = np.full(256, 4, np.int64)
_CLASS[128:] = 6
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58] = 0, 1, 2
_CLASS[[ord(c) for c in ".,;:!?'\"()-"]] = 3
_CLASS[IS_SPACE.nonzero()[0]] = 5
_IS_SYMBOL = np.isin(np.arange(256), [ord(c) for c in SYMBOLS])


def text_counts(words: Words) -> dict[str, np.ndarray]:
    """Per text: words, code points in words, symbols, repeated lines and words in repeated runs of three."""
    data, texts = words.data, len(words.offsets) - 1
    text_of_word = np.repeat(np.arange(texts), words.counts)
    letters = ~IS_SPACE[data] & ((data & 0xC0) != 0x80)

    # Runs of three words, told apart by text; all words of runs found twice or more count once each.
    hashes = words.hashes()
    starts, _ = words.windows(3)
    runs = mix(mix(hashes[starts] + np.uint64(1)) + hashes[starts + 1]) * np.uint64(3) + hashes[starts + 2]
    _, which, times = np.unique(mix(runs) + text_of_word[starts].astype(np.uint64), return_inverse=True, return_counts=True)
    repeated = starts[times[which] > 1]
    covered = np.zeros(len(words), np.int64)
    for k in range(3):
        covered[repeated + k] = 1

    # Lines end at a line feed or at the end of their text; those equal to an earlier line of it are repeats.
    breaks = np.flatnonzero(data == 10)
    line_starts = np.unique(np.concatenate([breaks + 1, words.offsets[:-1]]))
    line_text = np.searchsorted(words.offsets, line_starts, "right") - 1
    line_starts, line_text = line_starts[line_text < texts], line_text[line_text < texts]
    line_ends = np.minimum(np.append(breaks, len(data))[np.searchsorted(breaks, line_starts)], words.offsets[line_text + 1])
    filled = np.searchsorted(words.starts, line_ends) > np.searchsorted(words.starts, line_starts)
    line_starts, line_ends, line_text = line_starts[filled], line_ends[filled], line_text[filled]
    keys = span_hashes(data, line_starts, line_ends) + line_text.astype(np.uint64)
    again = np.ones(len(keys), bool)
    again[np.unique(keys, return_index=True)[1]] = False
    return {"n_words": words.counts, "word_chars": sums_per_text(letters.astype(np.int64), words.offsets),
            "n_symbols": sums_per_text(_IS_SYMBOL[data].astype(np.int64), words.offsets),
            "n_dup_lines": np.bincount(line_text[again], minlength=texts), "n_repeat_words": sums_per_text(covered, words.first)}


def common_words(docs: DataFrame, number: int = COMMON_WORDS) -> DataFrame:
    """Per language the hashes of its most common words, in ascending order: lang, common.

    Every word counts, wherever it stands; tasks add up their own words before they are shuffled.
    """
    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[np.ndarray]] = {}
        size = 0

        def counted() -> Iterator[pa.RecordBatch]:
            for lang, hashes in waiting.items():
                found, times = np.unique(np.concatenate(hashes), return_counts=True)
                yield pa.record_batch({"lang": pa.array([lang], pa.string()).take(pa.array(np.zeros(len(found), np.int64))), "word": found, "times": times})

        for batch in slices(batches):
            words = Words(batch["text"], lower=True)
            hashes = words.hashes().view(np.int64)
            for i, lang in enumerate(batch["lang"].to_pylist()):
                waiting.setdefault(lang, []).append(hashes[words.first[i]:words.first[i + 1]])
            size += len(hashes)
            if size > _COUNTED_AT_ONCE:
                yield from counted()
                waiting, size = {}, 0
        yield from counted()

    counts = (docs.where("lang IS NOT NULL").select("lang", "text").mapInArrow(report, "lang string, word long, times long")
              .groupBy("lang", "word").agg(F.sum("times").alias("times")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("times"), "word"))
    return (counts.withColumn("rank", rank).where(F.col("rank") <= number)
            .groupBy("lang").agg(F.sort_array(F.collect_list("word")).alias("common")))


def divergence(a: Column, b: Column) -> Column:
    """Jensen-Shannon distance of two histograms of the same length, each taken relative to its sum."""
    def total(values: Column) -> Column:
        return F.greatest(F.aggregate(values, F.lit(0.0), lambda s, x: s + x), F.lit(1e-300))

    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    pairs = F.zip_with(a, b, lambda x, y: F.struct((x / total(a)).alias("p"), (y / total(b)).alias("q")))
    return F.sqrt(F.greatest(F.aggregate(pairs, F.lit(0.0), lambda s, x: s + (part(x["p"], x["q"]) + part(x["q"], x["p"])) / 2), F.lit(0.0)))


def judge_texts(docs: DataFrame) -> DataFrame:
    """Counts, distances and verdict per document.

    `base_failed` marks texts of fewer than 50 words and those that repeat more than
    half of their words; null and empty texts are among them. Others are kept
    unless a distance is too large. Texts without a language, or in one with fewer than
    REFERENCE_WORDS words in all, have nothing to be compared with: their distances are
    null, and `base_failed` alone decides. Repeated rows are judged each by itself.
    """
    spark = docs.sparkSession
    ship_package(spark)
    path = work_path(spark, "quality_rules")
    docs = docs.select("doc_id", F.nullif("lang", F.lit("")).alias("lang"), "text")
    # Written tables have a known size, so Spark joins the texts to small ones without shuffling them.
    common_words(docs).write.parquet(f"{path}/common")
    texts = docs.join(spark.read.parquet(f"{path}/common"), "lang", "left")
    classes, number = len(CHARACTER_CLASSES), COMMON_WORDS

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            raw = Words(batch["text"])
            texts = len(raw.offsets) - 1
            text_of_byte = np.repeat(np.arange(texts), np.diff(raw.offsets))
            counted = (raw.data & 0xC0) != 0x80
            characters = np.bincount((text_of_byte * classes + _CLASS[raw.data])[counted], minlength=texts * classes).reshape(texts, -1)
            words = Words(batch["text"], lower=True)
            hashes, usual = words.hashes().view(np.int64), np.zeros((texts, number + 1), np.int64)
            for i, common in enumerate(batch["common"]):
                own = hashes[words.first[i]:words.first[i + 1]]
                if common.is_valid:
                    reference = common.values.to_numpy()
                    at = np.minimum(np.searchsorted(reference, own), len(reference) - 1)
                    at = np.where(reference[at] == own, at, number)
                else:
                    at = np.full(len(own), number)
                usual[i] = np.bincount(at, minlength=number + 1)
            rows = text_counts(raw) | {"characters": pa.array(list(characters.astype(float))), "usual": pa.array(list(usual.astype(float)))}
            yield pa.record_batch({"doc_id": batch["doc_id"], "lang": batch["lang"]} | rows)

    schema = docs.drop("text").schema
    for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"):
        schema = schema.add(name, "long")
    for name in ("characters", "usual"):
        schema = schema.add(name, ArrayType(DoubleType()))
    texts.select("doc_id", "lang", "text", "common").mapInArrow(measure, schema).write.parquet(f"{path}/measured")
    measured = spark.read.parquet(f"{path}/measured")
    references = measured.where("lang IS NOT NULL").groupBy("lang").agg(
        F.sum("n_words").alias("all_words"),
        F.array(*(F.sum(F.col("characters")[i]) for i in range(classes))).alias("all_characters"),
        F.array(*(F.sum(F.col("usual")[i]) for i in range(number + 1))).alias("all_usual"))
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    references.where(F.col("all_words") >= REFERENCE_WORDS).drop("all_words").write.parquet(f"{path}/references")
    known = F.col("all_usual").isNotNull()
    usual = (F.col("character_distance") <= MAX_CHARACTER_DISTANCE) & (F.col("word_distance") <= MAX_WORD_DISTANCE)
    return (measured.join(spark.read.parquet(f"{path}/references"), "lang", "left")
            .withColumn("character_distance", F.when(known, divergence(F.col("characters"), F.col("all_characters"))))
            .withColumn("word_distance", F.when(known, divergence(F.col("usual"), F.col("all_usual"))))
            .withColumn("base_failed", base_failed)
            .withColumn("kept", ~F.col("base_failed") & (~known | usual))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                    "character_distance", "word_distance"))


def corpus_rules(spark, folder: str) -> DataFrame:
    """Rule-based quality of the folder's documents."""
    return judge_texts(spark.read.parquet(f"{folder}/documents.parquet"))
