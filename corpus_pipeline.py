"""Prepares a text corpus for training: quality, near duplicates, repeated passages, mix, sequences.

Every stage takes (session, documents, data folder) and returns documents, the last one packed
sequences. A stage's result is written as Parquet and read again by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.llm.ngram_join import near_duplicates
from riskspark.llm.packing import pack_documents
from riskspark.llm.quality_classifier import KEEP_SCORE, fit_quality, score_quality
from riskspark.llm.source_mixing import mix_sources
from riskspark.llm.substring_dedup import remove_repeats
from riskspark.llm.tokens import tokenizer_path
from riskspark.session import work_path


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier, trained on the folder's labels, accepts."""
    model = fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_quality(docs, model).where(F.col("score") >= KEEP_SCORE).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates; documents without an id stay.

    Of rows equal in id and text, as when a file is loaded twice, one stays, also where the id is missing.
    """
    later = near_duplicates(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that an earlier one holds; those that nothing is left of go."""
    cleaned = remove_repeats(docs).where("n_removed = 0 OR n_removed < n_words")
    return cleaned.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(docs.columns)


def sample_to_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """A sample of the documents in which sources, languages and topics meet their target shares.

    Documents of scarce ones are in it more than once.
    """
    return mix_sources(docs).withColumn("_copy", F.explode(F.expr("array_repeat(0, copies)"))).select(docs.columns)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces of the documents with their token ids and places in sequences."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"), with_ids=True)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("substring dedup", cut_repeated_passages),
    ("mixing sources to target weights", sample_to_mix),
    ("best-fit packing", pack_into_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the folder's documents."""
    docs, work = spark.read.parquet(f"{folder}/documents.parquet"), work_path(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
