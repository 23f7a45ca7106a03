"""Screening of features before training, by how well their values part defaults from repaid loans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskspark.operators.ordering import cumulative

KEY = "SK_ID_CURR"
LABEL = "TARGET"
BINS = 10
DECIMALS = 6
# Added to both counts of a bin, so that a bin without defaults has a finite weight.
SMOOTHING = 0.5


def labelled_once(features: DataFrame) -> DataFrame:
    """One row per applicant with a label of 0 or 1."""
    return features.where(F.col(LABEL).isin(0, 1)).dropDuplicates([KEY])


def bin_entries(rows: DataFrame) -> Column:
    """All features of a row as (feature, text, number): texts as they are, numbers rounded."""
    entries = []
    for name, kind in rows.dtypes:
        if name not in (KEY, LABEL):
            text = F.col(name) if kind == "string" else F.lit(None).cast("string")
            number = F.lit(None).cast("double") if kind == "string" else F.round(F.col(name).cast("double"), DECIMALS) + 0.0
            entries.append(F.struct(F.lit(name).alias("feature"), text.alias("text"), number.alias("number")))
    return F.array(*entries)


def feature_bins(features: DataFrame, bins: int = BINS) -> DataFrame:
    """Every feature cut into bins: feature, bin, from_value, repaid, defaults, applications, evidence and its information value.

    A text has a bin per value. Numbers are cut by rank into `bins` parts of about equal size, with equal values
    together; missing ones have a bin of their own. Rows are counted per feature and value, and ranks are running sums over those
    counts in ranges of all features at once, so no feature is sorted in one task. `evidence` is the log of a bin's share of
    repaid loans over its share of defaults.
    """
    rows = labelled_once(features)
    n = max(rows.count(), 1)
    counted = (rows.select(F.col(LABEL).alias("label"), F.explode(bin_entries(rows)).alias("e"))
               .groupBy("e.feature", "e.text", "e.number")
               .agg(F.count_if(F.col("label") == 0).alias("repaid"), F.count_if(F.col("label") == 1).alias("defaults"))
               .withColumn("applications", F.col("repaid") + F.col("defaults")))
    ranked = cumulative(counted, [F.col("number"), F.col("text")], sums=["applications"], partition=["feature"])
    place = F.floor((F.col("cum_applications") - F.col("applications")) * bins / F.lit(n)).cast("string")
    binned = ranked.withColumn("bin", F.coalesce("text", F.when(F.col("number").isNotNull(), place), F.lit("missing")))
    found = binned.groupBy("feature", "bin").agg(F.min("number").alias("from_value"), *(F.sum(c).alias(c) for c in ("repaid", "defaults", "applications")))
    totals = found.groupBy("feature").agg(F.sum(F.col("repaid") + SMOOTHING).alias("all_repaid"), F.sum(F.col("defaults") + SMOOTHING).alias("all_defaults"))
    repaid, defaults = (F.col("repaid") + SMOOTHING) / F.col("all_repaid"), (F.col("defaults") + SMOOTHING) / F.col("all_defaults")
    return (found.join(totals, "feature").withColumn("evidence", F.log(repaid / defaults))
            .withColumn("information", (repaid - defaults) * F.col("evidence")).drop("all_repaid", "all_defaults"))


def information_values(features: DataFrame, bins: int = BINS) -> DataFrame:
    """Per feature its number of bins and its information value: 0 for one that tells nothing, never negative."""
    return feature_bins(features, bins).groupBy("feature").agg(
        F.count(F.lit(1)).cast("int").alias("bins"), F.greatest(F.sum("information"), F.lit(0.0)).alias("information_value"))
