"""The default model: boosted trees on the encoded feature table.

The learner is `riskspark.operators.boosting` with the model settings: 1,000
rounds by default, learning rate 0.05, trees of at most 31 leaves and depth 5,
90% of features and 80% of rows per round, seed 42, 255 bins and 20 rows per
leaf. The rarer class is weighted by count(commoner) / count(rarer).

A `CreditModel` carries everything scoring needs: the trees, the feature
order, the category codes and the fitted cleaning fill values. Scoring is a
projection plus the tree ensemble, with no shuffle and no action, so a row
scores the same alone or in any batch.
"""

from __future__ import annotations

import datetime as _dt
import json
from dataclasses import asdict, dataclass, field, replace
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.operators.boosting import NODE, BoostedTrees, boost, matrix
from riskspark.operators.cleaning import CleaningFit
from riskspark.operators.early_stopping import PATIENCE, Watch
from riskspark.operators.encoding import aligned_numeric, codes_to_dict, fit_category_codes
from riskspark.session import ship_package

KEY = "SK_ID_CURR"
LABEL = "TARGET"

# Each level of a tree is a job over every partition of the binned rows, which each send sums of the same size, however
# few their rows. So there is one partition per core, but for small tables, and more only where one would get too large.
# Clusters with many cores, or a default parallelism beyond their cores, get more than a few partitions only for many rows.
MIN_ROWS_PER_TRAINING_PARTITION = 10_000
FEW_TRAINING_PARTITIONS = 12
MIN_ROWS_PER_PARTITION_OF_MANY = 400_000
MAX_ROWS_PER_TRAINING_PARTITION = 1_000_000

NODES_SCHEMA = ("tree int, node int, feature int, bin int, threshold double, left_child int, right_child int, "
                "value double, gain double, n_rows bigint")


@dataclass
class ModelConfig:
    """Boosting settings; `n_rounds` is the number of trees."""

    n_rounds: int = 1000
    learning_rate: float = 0.05
    max_depth: int = 5
    max_leaves: int = 31
    feature_fraction: float = 0.9
    bagging_fraction: float = 0.8
    seed: int = 42
    max_bins: int = 255
    min_rows_per_leaf: int = 20
    balance_classes: bool = True


@dataclass
class CreditModel:
    trees: BoostedTrees
    feature_names: list[str]
    text_columns: list[str]
    codes: dict[str, dict[str, int]]
    fills: dict[str, CleaningFit] = field(default_factory=dict)
    config: ModelConfig = field(default_factory=ModelConfig)
    metrics: dict = field(default_factory=dict)

    # ---- scoring -------------------------------------------------------
    def features(self, df: DataFrame) -> DataFrame:
        """The columns of `df` that are no model features, and `features`, the array of those that are (absent ones 0, unseen text -1)."""
        encoded, features = aligned_numeric(df, self.feature_names, self.codes, self.text_columns)
        keep = [c for c in df.columns if c not in self.feature_names]
        return encoded.select(*keep, features.alias("features"))

    def score(self, df: DataFrame) -> DataFrame:
        """Adds `probability` (P(default)) and `log_odds` to `df`."""
        if not self.feature_names:
            raise ValueError("the model was saved without the names of its features, so it can't score rows")
        ship_package(df.sparkSession)
        shared, width = df.sparkSession.sparkContext.broadcast(self.trees), len(self.feature_names)

        @F.arrow_udf("double")
        def log_odds(x: pa.Array) -> pa.Array:
            return pa.array(shared.value.log_odds(matrix(x, width)))

        scored = self.features(df).withColumn("log_odds", log_odds("features")).drop("features")
        return scored.select(*[c for c in scored.columns if c != "log_odds"],
                             (1.0 / (1.0 + F.exp(-F.col("log_odds")))).alias("probability"), "log_odds")

    # ---- persistence ---------------------------------------------------
    def save(self, path: str, with_side_files: bool = True) -> dict[str, str]:
        """Save under `path`: the trees always; codes, fill values, feature names, config and metrics
        as side files when asked. Returns the written paths."""
        spark = SparkSession.getActiveSession()
        nodes = [(t, n, *values) for t, tree in enumerate(self.trees.trees) for n, values in enumerate(tree.tolist())]
        # The log-odds before the first tree are kept as a tree of one leaf, numbered -1.
        nodes.append((-1, 0, -1, 0, 0.0, -1, -1, self.trees.start, 0.0, 0))
        spark.createDataFrame(nodes, NODES_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{path}/model")
        paths = {"model": f"{path}/model"}
        if with_side_files:
            meta = {
                "feature_names": self.feature_names,
                "text_columns": self.text_columns,
                "config": asdict(self.config),
                "fills": {k: json.loads(v.to_json()) for k, v in self.fills.items()},
                "metrics": self.metrics,
            }
            spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite").text(
                f"{path}/meta")
            rows = [(c, v, code) for c, m in self.codes.items() for v, code in m.items()]
            spark.createDataFrame(rows, "column_name string, value string, code bigint").write.mode(
                "overwrite").parquet(f"{path}/codes")
            summary = {
                "timestamp": _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d_%H%M%S"),
                "model_type": "BoostedTrees",
                "n_features": len(self.feature_names),
                "roc_auc": self.metrics.get("roc_auc"),
                "feature_names": self.feature_names,
                "model_config": asdict(self.config),
            }
            spark.createDataFrame([(json.dumps(summary),)], "summary string").coalesce(1).write.mode(
                "overwrite").text(f"{path}/summary")
            paths.update(meta=f"{path}/meta", codes=f"{path}/codes", summary=f"{path}/summary")
        return paths

    @staticmethod
    def load(path: str, spark: SparkSession | None = None) -> "CreditModel":
        """Load a saved model in `spark` or the active session.

        Without its side files the trees can be looked at, but rows can't be scored.
        """
        from riskspark.sources.tables import path_exists

        spark = spark or SparkSession.getActiveSession()
        trees = load_trees(spark, path)
        meta: dict = {}
        if path_exists(spark, f"{path}/meta"):
            meta = json.loads(spark.read.text(f"{path}/meta").first()["value"])
        codes: dict[str, dict[str, int]] = {}
        if path_exists(spark, f"{path}/codes"):
            codes = codes_to_dict(spark.read.parquet(f"{path}/codes"))
        names = meta.get("feature_names", [])
        fills = {k: CleaningFit(v["table"], v["medians"], v["fills"]) for k, v in meta.get("fills", {}).items()}
        config = ModelConfig(**meta["config"]) if "config" in meta else ModelConfig()
        return CreditModel(trees, names, meta.get("text_columns", []), codes, fills, config, meta.get("metrics", {}))


def text_feature_columns(df: DataFrame) -> list[str]:
    return [c for c, t in df.dtypes if t == "string" and c not in (KEY, LABEL)]


def load_trees(spark: SparkSession, path: str) -> BoostedTrees:
    start, trees = 0.0, {}
    for r in sorted(spark.read.parquet(f"{path}/model").collect(), key=lambda r: (r["tree"], r["node"])):
        if r["tree"] < 0:
            start = r["value"]
        else:
            trees.setdefault(r["tree"], []).append(tuple(r)[2:])
    return BoostedTrees(start, [np.array(trees[t], NODE) for t in sorted(trees)])


@dataclass
class Fit:
    """A model with the AUC of the rows that watched it after each round, its best round and the last."""

    model: CreditModel
    aucs: list[tuple[int, float | None]]
    best: int
    last: int


def train_together(rows: DataFrame, uses: list[Column], config: ModelConfig, watches: dict[int, Column] | None = None,
                   patience: int = PATIENCE, codes_from: DataFrame | None = None, numeric_text: list[str] = (),
                   fills: dict[str, CleaningFit] | None = None, followers: dict[int, int] | None = None) -> list[Fit]:
    """Fit one model per entry of `uses`, the condition on the rows it learns from, in the same Spark jobs.

    `watches` gives, by model, the condition on the rows that watch it; its training ends once it has gone `patience`
    rounds without a better AUC. `followers` gives, by model, the watched one whose best number of rounds it gets too.
    Models hold the trees of all rounds done.
    Codes are fitted on `codes_from` (default: `rows`). Every column but key, label and those that start with an
    underscore is a model feature, in table order.
    """
    names = [c for c in rows.columns if c not in (KEY, LABEL) and not c.startswith("_")]
    text_cols = [c for c in text_feature_columns(rows) if c in names]
    codes = codes_to_dict(fit_category_codes(codes_from if codes_from is not None else rows, text_cols, list(numeric_text)))
    counts = rows.groupBy(F.col(LABEL).cast("int").alias("label")).agg(
        F.count(F.lit(1)).alias("rows"), *(F.count_if(use).alias(f"m{i}") for i, use in enumerate(uses))).collect()
    label, weights, starts = F.col(LABEL).cast("double"), [], []
    for i, use in enumerate(uses):
        of = {r["label"]: r[f"m{i}"] for r in counts if r[f"m{i}"]}
        if len(of) < 2:
            raise ValueError("cannot train on a single class" if of else "cannot train on an empty table")
        weight = {k: max(of.values()) / n if config.balance_classes else 1.0 for k, n in of.items()}
        weights.append(F.when(use, F.when(label == 1, weight[1]).otherwise(weight[0])).otherwise(0.0))
        starts.append(log(weight[1] * of[1] / (weight[0] * of[0])))
    watching = [F.when(use, F.lit(m)) for m, use in (watches or {}).items()]
    shell = CreditModel(BoostedTrees(), names, text_cols, codes, dict(fills or {}), config)
    # Placing rows by key in a sorted order makes the sampling of rows, and so the fit, repeatable.
    partitions = training_partitions(sum(r["rows"] for r in counts), rows.sparkSession.sparkContext.defaultParallelism)
    placed = rows.withColumns({"_weights": F.array(*weights), "_label": label,
                               "_watching": F.array_compact(F.array(*watching)) if watching else F.array().cast("array<int>")})
    placed = placed.repartition(partitions, KEY).sortWithinPartitions(KEY)
    data = shell.features(placed).select(F.col("_label").alias("label"), F.col("_weights").alias("weights"),
                                         F.col("features").alias("x"), "_watching").persist()
    watch: Watch | None = None
    if watches:
        watch = Watch(data.select(F.explode("_watching").alias("model"), "label", "x"), len(names), list(watches),
                      followers or {}, patience, n_rounds=config.n_rounds)
    try:
        grown = boost(data, len(names), starts, config, watch)
    finally:
        data.unpersist()
    fits = []
    for m, trees in enumerate(grown):
        best, last = watch.rounds(m) if m in (watches or {}) else (len(trees.trees), len(trees.trees))
        fits.append(Fit(replace(shell, trees=trees), watch.aucs[m] if m in (watches or {}) else [], best, last))
    return fits


def training_partitions(n_rows: int, cores: int) -> int:
    useful = max(min(FEW_TRAINING_PARTITIONS, -(-n_rows // MIN_ROWS_PER_TRAINING_PARTITION)), -(-n_rows // MIN_ROWS_PER_PARTITION_OF_MANY))
    return max(min(cores, useful), -(-n_rows // MAX_ROWS_PER_TRAINING_PARTITION))


def train(features: DataFrame, config: ModelConfig | None = None, codes_from: DataFrame | None = None,
          numeric_text: list[str] = (), fills: dict[str, CleaningFit] | None = None) -> CreditModel:
    """Fit category codes and boosted trees on a feature table (key, label and feature columns)."""
    fit, = train_together(features, [F.lit(True)], config or ModelConfig(), codes_from=codes_from, numeric_text=numeric_text, fills=fills)
    return fit.model


def tree_nodes(spark: SparkSession, model_path: str) -> DataFrame:
    """The node table of a saved model: tree, node, feature (-1 for a leaf), threshold, children, value, gain and rows."""
    return spark.read.parquet(f"{model_path}/model")


def feature_importance(spark: SparkSession, model_path: str, feature_names: list[str], top: int = 20) -> DataFrame:
    """Per model feature: split_count, gain_share, rank by splits (ties by name) and in_top_N."""
    from pyspark.sql.window import Window

    nodes = tree_nodes(spark, model_path).filter(F.col("feature") >= 0)
    per_feature = nodes.groupBy(F.col("feature").alias("idx")).agg(
        F.count(F.lit(1)).alias("split_count"), F.sum("gain").alias("gain"))
    names = spark.createDataFrame(list(enumerate(feature_names)), "idx int, feature string")
    joined = names.join(per_feature, "idx", "left").select(
        "feature", F.coalesce("split_count", F.lit(0)).cast("long").alias("split_count"),
        F.coalesce("gain", F.lit(0.0)).alias("gain"))
    # One row per model feature: a small, bounded table.
    everything = Window.partitionBy()
    total_gain = F.sum("gain").over(everything)
    ranked = joined.select(
        "feature", "split_count",
        F.coalesce(F.try_divide(F.col("gain"), F.when(total_gain != 0, total_gain)), F.lit(0.0)).alias("gain_share"),
        F.row_number().over(Window.orderBy(F.desc("split_count"), F.asc("feature"))).cast("int").alias("rank"),
    )
    return ranked.withColumn(f"in_top_{top}", F.col("rank") <= top)
