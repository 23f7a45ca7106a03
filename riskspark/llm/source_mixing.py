"""Mixes documents to target shares of sources, languages and topics.

Iterative proportional fitting weighs the cells of (source, language, topic) until
the weighted tokens match the targets of each of the three. Documents are then
sampled in proportion to their cell's weight, those of scarce cells more than once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskspark.session import checkpoint_dir

DIMENSIONS = ("source", "lang", "topic")
# Targets are the shares that the corpus has, raised to this power: 1 leaves them, 0 makes them equal.
FLATTENING = 0.7
# Expected tokens of the sample, as a share of all tokens.
KEPT_TOKENS = 0.7
SWEEPS = 15
TOLERANCE = 0.001


def text_topic(text: str = "text") -> Column:
    """What kind of text it is: a table, a legal notice or prose."""
    return F.when(F.contains(F.col(text), F.lit(" | ")), "table").when(F.contains(F.lower(text), F.lit("license")), "notice").otherwise("prose")


def rake(cells: DataFrame, dimensions: tuple[str, ...] = DIMENSIONS, flattening: float = FLATTENING) -> DataFrame:
    """Adds to cells of `tokens` the `weight` at which all dimensions meet their targets.

    Fitting stops once no value's share is off by more than TOLERANCE of its target, or
    after SWEEPS sweeps, for targets that no weights can meet.
    """
    checkpoint_dir(cells.sparkSession)
    for name in dimensions:
        share = F.pow(F.sum("tokens").over(Window.partitionBy(name)).cast("double"), F.lit(flattening))
        cells = cells.withColumn(f"target_{name}", share)
    cells = cells.withColumn("weight", F.lit(1.0)).checkpoint()
    # A value's target is its part of the sum over values, each of which counts once.
    sums = {}
    for name in dimensions:
        sums[name] = cells.groupBy(name).agg(F.first(f"target_{name}").alias("t")).agg(F.sum("t")).first()[0] or 1.0
    for _ in range(SWEEPS):
        off = F.lit(0.0)
        for name in dimensions:
            tokens = F.sum(F.col("weight") * F.col("tokens")).over(Window.partitionBy(name))
            cells = cells.withColumn("factor", F.col(f"target_{name}") / sums[name] / tokens)
            # The first dimension also sets the scale: from then on all weighted tokens add up to 1.
            cells = cells.withColumn("off", F.greatest(off, F.abs(F.col("factor") - 1))).withColumn("weight", F.col("weight") * F.col("factor"))
            off = F.col("off")
        cells = cells.checkpoint()
        if (cells.agg(F.max("off")).first()[0] or 0) <= TOLERANCE:
            break
    return cells.select(*dimensions, "tokens", "weight")


def calibrated(cells: DataFrame, kept: float = KEPT_TOKENS) -> DataFrame:
    """Adds how many `times` each cell's documents are expected in the sample, so that it holds a share `kept` of all tokens.

    Times are in proportion to the weights, so the sample meets the targets as the weights do. Above 1,
    documents of a scarce cell are taken more than once.
    """
    weighted, total = cells.agg(F.sum(F.col("weight") * F.col("tokens")), F.sum("tokens")).first()
    return cells.withColumn("times", F.col("weight") * (kept * total / weighted) if total else F.lit(1.0))


def mix_sources(docs: DataFrame, flattening: float = FLATTENING, kept: float = KEPT_TOKENS, seed: int = 17) -> DataFrame:
    """The documents with tokens (words), topic, weight, probability, `selected` and `copies`.

    The sample holds each document `copies` times: not at all, once, or more often where its source,
    language or topic has fewer tokens than its target asks for. `probability` is the chance to be
    selected, that is, to have a copy at all. A missing source or language counts as a value of its own. Texts without words weigh
    one token. The choice hangs on the id and the seed alone, so rows that repeat an id go the same way.
    """
    names = {d: f"_{d}" for d in DIMENSIONS}
    docs = docs.drop("n_tokens", "topic", "weight", "probability", "copies", "selected")
    # Cells are few: sums by cell are formed in every task before anything is shuffled.
    marked = (docs.withColumn("topic", text_topic())
              .withColumn("n_tokens", F.greatest(F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)), F.lit(1)).cast("long"))
              .withColumns({alias: F.coalesce(F.col(d).cast("string"), F.lit("\0missing")) for d, alias in names.items()}))
    cells = marked.groupBy(*names.values()).agg(F.sum("n_tokens").alias("tokens"))
    cells = calibrated(rake(cells, tuple(names.values()), flattening), kept).drop("tokens")
    chance = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) / float(1 << 53)
    return (marked.join(cells, list(names.values())).withColumn("probability", F.least(F.lit(1.0), "times"))
            .withColumn("copies", F.ceil(F.col("times") - chance).cast("int")).withColumn("selected", F.col("copies") > 0)
            .drop(*names.values(), "times"))


def corpus_mix(spark, folder: str) -> DataFrame:
    """Sampling weights and choices for all the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source", "lang")
    return mix_sources(docs).drop("text")
