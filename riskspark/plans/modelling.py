"""Training, scoring, evaluation, export and explanation jobs of the default model.

Fitted models are saved under the shared work folder and reused within a
session; every job reads a model back from storage, so what is scored is
always what was saved.
"""

from __future__ import annotations

import datetime as _dt
import json
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskspark.functions.catalogue import tag_groups
from riskspark.functions.columns import band_advice, format_percentage, predicted_class, risk_band
from riskspark.operators import metrics, sampling
from riskspark.operators.cleaning import PRESETS
from riskspark.operators.boosting import final_probabilities, round_probabilities
from riskspark.operators.early_stopping import PATIENCE
from riskspark.operators.encoding import fit_category_codes
from riskspark.operators.explain import feature_contributions as explain_rows
from riskspark.operators.model import KEY, LABEL, CreditModel, Fit, ModelConfig, feature_importance as split_importance
from riskspark.operators.model import text_feature_columns, train_together
from riskspark.plans.features import cleaned, feature_table_written, fit_fill_values
from riskspark.session import work_path
from riskspark.sources.tables import folder_version, load_table, path_exists

# Models fitted in this session and where they are saved, by (application id, files of the data folder, part, config).
_MODELS: dict[tuple, tuple[CreditModel, str]] = {}


def numeric_text_columns(spark: SparkSession, folder: str) -> list[str]:
    """Application columns delivered as numbers but kept as text categories."""
    raw = load_table(spark, folder, "application_train")
    rule = PRESETS["application_train"]
    return [f.name for f in raw.schema.fields
            if rule(f.name, f.dataType).kind == "text" and f.dataType.typeName() != "string"]


def _split(ft: DataFrame, seed: int = 42) -> DataFrame:
    return sampling.stratified_split(sampling.applicants(ft), 0.2, seed)


def train_side(ft: DataFrame, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Feature-table rows of training and test applicants of the seeded stratified split."""
    split = _split(ft, seed).select(KEY, "is_test")
    joined = ft.join(split, KEY, "inner")
    return joined.filter(~F.col("is_test")).drop("is_test"), joined.filter(F.col("is_test")).drop("is_test")


def train_stopping_early(rows: DataFrame, config: ModelConfig, numeric_text: list[str], fills: dict | None = None) -> CreditModel:
    """The model of all `rows`, with as many rounds as were best for a fifth of its applicants in a model grown beside it without them."""
    marked = rows.join(_split(rows, config.seed + 1).select(KEY, F.col("is_test").alias("_watches")), KEY)
    _, whole = train_together(marked, [~F.col("_watches"), F.lit(True)], config, {0: F.col("_watches")},
                              numeric_text=numeric_text, fills=fills, followers={1: 0})
    return whole.model


def train_watched(rows: DataFrame, watching: DataFrame, config: ModelConfig, numeric_text: list[str],
                  patience: int = PATIENCE, fills: dict | None = None) -> Fit:
    """A model of `rows`, codes included, grown until more rounds stop helping the `watching` rows."""
    both = rows.withColumn("_watches", F.lit(False)).unionByName(watching.withColumn("_watches", F.lit(True)))
    fit, = train_together(both, [~F.col("_watches")], config, {0: F.col("_watches")}, patience, rows, numeric_text, fills)
    return fit


def fitted_model(spark: SparkSession, folder: str, part: str = "all", config: ModelConfig | None = None) -> tuple[CreditModel, str]:
    """The model trained on all feature-table rows (`part='all'`) or on the training side of the split
    (`part='train'`), fitted once per session and saved under the work folder."""
    config = config or ModelConfig()
    key = (spark.sparkContext.applicationId, folder_version(spark, folder), part, json.dumps(asdict(config)))
    model, path = _MODELS.get(key, (None, None))
    if path is None or not path_exists(spark, f"{path}/model/_SUCCESS"):
        ft = feature_table_written(spark, folder)
        rows = ft if part == "all" else train_side(ft, config.seed)[0]
        model = train_stopping_early(rows, config, numeric_text_columns(spark, folder), fit_fill_values(spark, folder))
        path = work_path(spark, f"model_{part}")
        model.save(path)
        _MODELS[key] = model, path
    return replace(model, metrics={}), path


# ---- inputs of the model -------------------------------------------------

def category_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of every text value of the cleaned training applications."""
    apps = cleaned(spark, folder, "application_train")
    return fit_category_codes(apps, text_feature_columns(apps), numeric_text_columns(spark, folder))


def encoded_training_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """(SK_ID_CURR, TARGET, features array<double>) in the model's feature order."""
    from riskspark.operators.encoding import codes_to_dict

    ft = feature_table_written(spark, folder)
    text_cols = text_feature_columns(ft)
    codes = codes_to_dict(fit_category_codes(ft, text_cols, numeric_text_columns(spark, folder)))
    shell = CreditModel(None, [c for c in ft.columns if c not in (KEY, LABEL)], text_cols, codes)
    return shell.features(ft).select(KEY, LABEL, "features")


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    return sampling.class_weights(feature_table_written(spark, folder))


def stratified_split(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    return _split(feature_table_written(spark, folder), seed)


def stratified_folds(spark: SparkSession, folder: str, k: int = 5, seed: int = 42) -> DataFrame:
    return sampling.stratified_folds(sampling.applicants(feature_table_written(spark, folder)), k, seed)


def sample_rows(spark: SparkSession, folder: str, n: int | None = 1000, seed: int = 42) -> DataFrame:
    from riskspark.operators.layout import pack_maps

    return pack_maps(sampling.sample_applicants(feature_table_written(spark, folder), n, seed))


# ---- training and scoring ------------------------------------------------

def train_model(spark: SparkSession, folder: str, config: ModelConfig | None = None) -> DataFrame:
    """Training rows with the fitted model's probability of default."""
    model, _ = fitted_model(spark, folder, config=config)
    scored = model.score(feature_table_written(spark, folder))
    return scored.select(KEY, F.col(LABEL).cast("byte").alias(LABEL), "probability")


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    model, path = fitted_model(spark, folder)
    return split_importance(spark, path, model.feature_names)


def importance_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Split counts summed per catalogue group."""
    imp = tag_groups(feature_importance(spark, folder))
    per_group = imp.groupBy("feature_group").agg(F.count(F.lit(1)).alias("features"),
                                                 F.sum("split_count").cast("long").alias("split_count"))
    total = F.sum("split_count").over(Window.partitionBy())
    return per_group.select("feature_group", "features", "split_count",
                            F.coalesce(F.try_divide(F.col("split_count").cast("double"), F.when(total != 0, total)),
                                       F.lit(0.0)).alias("split_share"))


def holdout_scores(spark: SparkSession, folder: str, config: ModelConfig | None = None) -> DataFrame:
    """Test-side feature-table rows scored by the model fitted on the training side."""
    model, _ = fitted_model(spark, folder, "train", config)
    _, test = train_side(feature_table_written(spark, folder), model.config.seed)
    return model.score(test)


def scored_applicants(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Held-out applicants: SK_ID_CURR, Actual, Probability, Risk; also written as CSV with a header."""
    scored = holdout_scores(spark, folder).select(
        KEY, F.col(LABEL).cast("byte").alias("Actual"), F.col("probability").alias("Probability"),
        risk_band(F.col("probability")).alias("Risk"))
    output = output or work_path(spark, "scored_applicants")
    scored.write.mode("overwrite").option("header", True).csv(output)
    return spark.read.schema("SK_ID_CURR bigint, Actual tinyint, Probability double, Risk string").option(
        "header", True).csv(output)


def _holdout_metrics(scored: DataFrame) -> dict:
    s = scored.select(F.col(LABEL).alias("label"), F.col("probability").alias("score"))
    auc = metrics.roc_auc(s).first()["auc"]
    report = {r["label"]: r for r in metrics.classification_report(s).collect()}
    return {
        "roc_auc": auc,
        "precision": report["1"]["precision"],
        "recall": report["1"]["recall"],
        "f1_score": report["1"]["f1_score"],
        "accuracy": report["accuracy"]["f1_score"],
    }


def holdout_train_evaluate(spark: SparkSession, folder: str, output: str | None = None,
                           config: ModelConfig | None = None) -> DataFrame:
    """Split 80/20 by label, fit on 80%, score 20%: one row of held-out metrics.

    Writes the held-out scored applicants as CSV and saves the model with its
    feature names, config and metrics under `output`.
    """
    output = output or work_path(spark, "holdout")
    ft = feature_table_written(spark, folder)
    train_rows, test_rows = train_side(ft)
    model, _ = fitted_model(spark, folder, "train", config)
    scored = model.score(test_rows).persist()
    m = _holdout_metrics(scored)
    scored.select(KEY, F.col(LABEL).cast("byte").alias("Actual"), F.col("probability").alias("Probability"),
                  risk_band(F.col("probability")).alias("Risk")).write.mode("overwrite").option(
        "header", True).csv(f"{output}/scored_applicants")
    scored.unpersist()
    model.metrics = m
    model.save(f"{output}/model")
    row = (train_rows.count(), test_rows.count(), m["roc_auc"], m["precision"], m["recall"], m["f1_score"],
           m["accuracy"])
    return spark.createDataFrame([row], "n_train bigint, n_test bigint, roc_auc double, precision double, "
                                        "recall double, f1_score double, accuracy double")


def cross_validate_rows(rows: DataFrame, config: ModelConfig, k: int = 5, numeric_text: list[str] = ()) -> DataFrame:
    """Per fold: a fresh model on the other folds scores the fold; rows counted and AUC computed.

    All folds grow in the same jobs. Beside each fold's model grows one without a fifth of its applicants, who
    watch it to find the number of rounds.
    """
    people = sampling.applicants(rows)
    folds = sampling.stratified_folds(people, k, config.seed).select(KEY, F.col("fold").alias("_fold"))
    parts = sampling.stratified_folds(people, 5, config.seed + 1).select(KEY, (F.col("fold") == 0).alias("_watches"))
    marked = rows.join(folds, KEY).join(parts, KEY).persist()
    others = [F.col("_fold") != f for f in range(k)]
    fits = train_together(marked, [o & ~F.col("_watches") for o in others] + others, config,
                          {f: o & F.col("_watches") for f, o in enumerate(others)}, numeric_text=numeric_text,
                          followers={k + f: f for f in range(k)})
    models = [fit.model for fit in fits[k:]]
    encoded = models[0].features(marked).select(
        F.col("_fold").alias("model"), F.col(LABEL).alias("label"), F.col("features").alias("x"))
    scored = final_probabilities(encoded, [m.trees for m in models], len(models[0].feature_names)).withColumnRenamed("model", "fold")
    total = F.sum("test_rows").over(Window.partitionBy())
    sizes = scored.groupBy("fold").agg(F.count(F.lit(1)).alias("test_rows")).select("fold", (total - F.col("test_rows")).alias("train_rows"), "test_rows")
    result = sizes.join(metrics.auc_by(scored, "fold", "label", "probability"), "fold").orderBy("fold").collect()
    marked.unpersist()
    return rows.sparkSession.createDataFrame(result, "fold int, train_rows bigint, test_rows bigint, auc double")


def cross_validate(spark: SparkSession, folder: str, config: ModelConfig | None = None) -> DataFrame:
    """Five-fold cross-validated AUC over the whole feature table."""
    ft = feature_table_written(spark, folder)
    return cross_validate_rows(ft, config or ModelConfig(), 5, numeric_text_columns(spark, folder))


def evaluate_and_export(spark: SparkSession, folder: str, output: str | None = None,
                        config: ModelConfig | None = None) -> DataFrame:
    """Held-out metrics plus cross-validation on the training side, exported with the importance table.

    Writes under `output`/<YYYYMMDD_HHMMSS>: metrics.csv (one row), feature_importance.csv, the model and
    summary.json.
    """
    config = config or ModelConfig()
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d_%H%M%S")
    output = f"{output or work_path(spark, 'evaluation')}/{stamp}"
    ft = feature_table_written(spark, folder)
    train_rows, _ = train_side(ft, config.seed)
    scored = holdout_scores(spark, folder, config)
    m = _holdout_metrics(scored)
    cv = cross_validate_rows(train_rows, config, 5, numeric_text_columns(spark, folder))
    cv_stats = cv.agg(F.avg("auc").alias("mean"), F.stddev_pop("auc").alias("std")).first()
    report = spark.createDataFrame([(
        float(m["roc_auc"] or 0.0), float(m["precision"] or 0.0), float(m["recall"] or 0.0),
        float(m["f1_score"] or 0.0), float(cv_stats["mean"] or 0.0), float(cv_stats["std"] or 0.0),
    )], "ROC_AUC double, Precision double, Recall double, F1_Score double, CV_Mean double, CV_Std double")
    report.coalesce(1).write.mode("overwrite").option("header", True).csv(f"{output}/metrics")
    model, path = fitted_model(spark, folder, "train", config)
    split_importance(spark, path, model.feature_names).coalesce(1).write.mode("overwrite").option(
        "header", True).csv(f"{output}/feature_importance")
    model.metrics = {**m, "cv_mean": cv_stats["mean"], "cv_std": cv_stats["std"]}
    model.save(f"{output}/model")
    return report


def score_calibration(spark: SparkSession, folder: str, bins: int = 10) -> DataFrame:
    """Held-out rows in `bins` equal-count bins of predicted probability: observed default rate against
    the mean prediction per bin, to read how far class weighting moves scores from default rates."""
    from riskspark.operators.ordering import cumulative

    scored = holdout_scores(spark, folder).select(KEY, F.col(LABEL).alias("label"), F.col("probability"))
    n = scored.count()
    ranked = cumulative(scored, [F.col("probability"), F.col(KEY)])
    binned = ranked.withColumn("bin", (F.floor((F.col("_pos") - 1) * bins / F.lit(max(n, 1))) + 1).cast("int"))
    return binned.groupBy("bin").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("label") == 1).alias("defaults"),
        F.avg(F.col("label").cast("double")).alias("observed_default_rate"),
        F.avg("probability").alias("mean_probability"),
        F.min("probability").alias("min_probability"),
        F.max("probability").alias("max_probability"),
    )


def scoring_features(spark: SparkSession, folder: str) -> DataFrame:
    """Feature table of application_test cleaned with application_train's fill values."""
    return feature_table_written(spark, folder, spine="application_test")


def batch_score_applications(spark: SparkSession, folder: str, output: str | None = None, config: ModelConfig | None = None) -> DataFrame:
    """Score application_test with the trained model: probability, predicted class and band; written as CSV."""
    model, _ = fitted_model(spark, folder, config=config)
    scored = model.score(scoring_features(spark, folder)).select(
        KEY, "probability", predicted_class(F.col("probability")).alias("predicted"),
        risk_band(F.col("probability")).alias("risk"))
    output = output or work_path(spark, "predictions")
    scored.write.mode("overwrite").option("header", True).csv(output)
    return spark.read.schema("SK_ID_CURR bigint, probability double, predicted int, risk string").option(
        "header", True).csv(output)


def approval_thresholds(spark: SparkSession, folder: str, step: float = 0.05) -> DataFrame:
    """Per approval cut on the probability of default (multiples of `step`): applications to score that
    fall below it, their expected defaults and expected loss, to choose an approval policy for a batch."""
    model, _ = fitted_model(spark, folder)
    rows = scoring_features(spark, folder).dropDuplicates([KEY]).withColumn("credit_amount", F.col("AMT_CREDIT"))
    scored = model.score(rows).select("probability", "credit_amount")
    return metrics.approval_table(scored, "probability", "credit_amount", step)


def scenario_rows(scenarios: DataFrame) -> DataFrame:
    """What-if applicants as feature rows: given amounts and categories; ages and years as day offsets."""
    days = lambda c: F.when(F.col(c).isNotNull(), -365 * F.col(c))
    return scenarios.select(
        "scenario_id", "AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY", "AMT_GOODS_PRICE", "CNT_CHILDREN",
        days("AGE_YEARS").alias("DAYS_BIRTH"), days("YEARS_EMPLOYED").alias("DAYS_EMPLOYED"),
        "CODE_GENDER", "NAME_EDUCATION_TYPE", "NAME_FAMILY_STATUS", "NAME_INCOME_TYPE", "OCCUPATION_TYPE",
    )


def score_scenarios(spark: SparkSession, folder: str) -> DataFrame:
    """Probability and band of each what-if applicant; unsupplied features are 0, unseen categories -1."""
    model, _ = fitted_model(spark, folder)
    rows = scenario_rows(load_table(spark, folder, "applicant_scenarios"))
    scored = model.score(rows)
    return scored.select("scenario_id", "probability", risk_band(F.col("probability")).alias("risk"))


def model_save_reload(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Scores before saving and after loading the saved version in a new session; they must agree."""
    model, _ = fitted_model(spark, folder)
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d_%H%M%S")
    base = f"{output or work_path(spark, 'saved_models')}/{stamp}"
    model.save(f"{base}/full")
    model.save(f"{base}/bare", with_side_files=False)
    ft = feature_table_written(spark, folder)
    before = model.score(ft).select(KEY, F.col("probability").alias("probability_before"))

    other = spark.newSession()
    reloaded = CreditModel.load(f"{base}/full", other)
    CreditModel.load(f"{base}/bare", other)
    after_rows = other.read.parquet(*ft.inputFiles()).dropDuplicates([KEY])
    reloaded.score(after_rows).select(KEY, F.col("probability").alias("probability_after")).write.mode(
        "overwrite").parquet(f"{base}/after")
    after = spark.read.parquet(f"{base}/after")
    return before.join(after, KEY, "left")


# ---- explanation ---------------------------------------------------------

def feature_contributions(spark: SparkSession, folder: str, config: ModelConfig | None = None) -> DataFrame:
    """Per applicant and model feature: contribution to the log-odds and the base value."""
    model, path = fitted_model(spark, folder, config=config)
    rows = feature_table_written(spark, folder).dropDuplicates([KEY])
    return explain_rows(spark, model, path, rows)


def _mean_abs(contributions: DataFrame) -> DataFrame:
    return contributions.groupBy("feature").agg(F.avg(F.abs("contribution")).alias("mean_abs_contribution"))


def contribution_importance(spark: SparkSession, folder: str, top: int = 20) -> DataFrame:
    per_feature = _mean_abs(feature_contributions(spark, folder))
    ranked = per_feature.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("mean_abs_contribution"), "feature")).cast("int"))
    return ranked.filter(F.col("rank") <= top).select("rank", "feature", "mean_abs_contribution")


def contribution_group_importance(spark: SparkSession, folder: str) -> DataFrame:
    per_group = tag_groups(_mean_abs(feature_contributions(spark, folder))).groupBy("feature_group").agg(
        F.count(F.lit(1)).alias("features"), F.sum("mean_abs_contribution").alias("mean_abs_contribution"))
    total = F.sum("mean_abs_contribution").over(Window.partitionBy())
    return per_group.select("feature_group", "features", "mean_abs_contribution",
                            F.coalesce(F.try_divide(F.col("mean_abs_contribution"), F.when(total != 0, total)),
                                       F.lit(0.0)).alias("share"))


def applicant_risk_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per new application: probability, its text, band, advice and the three features raising its log-odds most."""
    model, path = fitted_model(spark, folder)
    rows = scoring_features(spark, folder).dropDuplicates([KEY])
    scored = model.score(rows).select(KEY, "probability")
    contrib = explain_rows(spark, model, path, rows).filter(F.col("contribution") > 0)
    reasons = contrib.groupBy(KEY).agg(
        F.slice(F.sort_array(F.collect_list(F.struct((-F.col("contribution")).alias("c"), "feature"))), 1, 3)
        .alias("_top"))
    out = scored.join(reasons, KEY, "left")
    risk = risk_band(F.col("probability"))
    return out.select(
        KEY, "probability", format_percentage(F.col("probability")).alias("probability_text"),
        risk.alias("risk"), band_advice(risk).alias("advice"),
        F.coalesce(F.transform("_top", lambda s: s["feature"]), F.array().cast("array<string>")).alias("top_reasons"))


def boosting_rounds_curve(spark: SparkSession, folder: str, config: ModelConfig | None = None, patience: int = PATIENCE) -> DataFrame:
    """Held-out AUC and log-loss after each boosting round, until AUC has not improved for `patience` rounds."""
    train_rows, test_rows = train_side(feature_table_written(spark, folder))
    fit = train_watched(train_rows, test_rows, config or ModelConfig(), numeric_text_columns(spark, folder), patience)
    rows = fit.model.features(test_rows).select(F.lit(0).alias("model"), F.col(LABEL).alias("label"), F.col("features").alias("x"))
    scored = round_probabilities(rows, [fit.model.trees.first(fit.last)], len(fit.model.feature_names))
    p = F.least(F.greatest(F.col("probability"), F.lit(1e-15)), F.lit(1 - 1e-15))
    y = F.col("label")
    loss = scored.groupBy("round").agg(F.avg(-(y * F.log(p) + (1 - y) * F.log(1 - p))).alias("test_logloss"))
    curve = spark.createDataFrame(fit.aucs, "round int, test_auc double").join(loss, "round")
    return curve.select("round", "test_auc", "test_logloss", (F.col("round") == fit.best).alias("is_best"))


def early_stopped_training(spark: SparkSession, folder: str, output: str | None = None, config: ModelConfig | None = None) -> DataFrame:
    """Train until 100 rounds bring no better AUC on applicants kept out of the fit; save the model of the best round.

    A fifth of the applicants are for the test alone and a fifth of the others only watch.
    """
    config = config or ModelConfig()
    others, test = train_side(feature_table_written(spark, folder), config.seed)
    fitted, watching = train_side(others, config.seed + 1)
    fit = train_watched(fitted, watching, config, numeric_text_columns(spark, folder), fills=fit_fill_values(spark, folder))
    model, watching_auc = replace(fit.model, trees=fit.model.trees.first(fit.best)), dict(fit.aucs)[fit.best]
    test_auc = metrics.roc_auc(model.score(test), LABEL, "probability").first()["auc"]
    model.metrics = {"roc_auc": test_auc, "watching_auc": watching_auc}
    model.save(output or work_path(spark, "early_stopped_model"))
    sizes = [rows.select(KEY).distinct().count() for rows in (fitted, watching, test)]
    return spark.createDataFrame([(*sizes, fit.last, fit.best, watching_auc, test_auc)],
                                 "fitted_applicants bigint, watching_applicants bigint, test_applicants bigint, "
                                 "rounds_done int, best_round int, watching_auc double, test_auc double")


def model_roc_curve(spark: SparkSession, folder: str, config: ModelConfig | None = None) -> DataFrame:
    """ROC curve of the trained model on held-out applicants."""
    return metrics.roc_curve(holdout_scores(spark, folder, config), LABEL, "probability")


def model_class_report(spark: SparkSession, folder: str, config: ModelConfig | None = None) -> DataFrame:
    """Class report of the trained model on held-out applicants, with the confusion matrix as predicted_0 and predicted_1."""
    scored = holdout_scores(spark, folder, config).select(F.col(LABEL).alias("label"), F.col("probability").alias("score"))
    cells = metrics.confusion_matrix(scored)
    predicted = [F.sum(F.when(F.col("predicted") == k, F.col("count")).otherwise(0)).alias(f"predicted_{k}") for k in (0, 1)]
    matrix = cells.groupBy(F.col("actual").cast("string").alias("actual")).agg(*predicted).union(cells.agg(F.lit("all").alias("actual"), *predicted))
    report = metrics.classification_report(scored)
    row = F.when(F.col("label").isin("0", "1"), F.col("label")).otherwise("all")
    return (report.join(matrix, row == F.col("actual"))
            .select("label", "predicted_0", "predicted_1", "precision", "recall", "f1_score", "support"))


def dashboard_model_run(spark: SparkSession, folder: str, explained: int = 500, output: str | None = None,
                        config: ModelConfig | None = None) -> DataFrame:
    """The interactive flow in one job: features, held-out evaluation, versioned save and the mean
    absolute contributions over a seeded sample of `explained` applicants, ranked.

    Model, metrics and held-out scores are saved under `output`/<YYYYMMDD_HHMMSS>.
    """
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d_%H%M%S")
    holdout_train_evaluate(spark, folder, f"{output or work_path(spark, 'dashboard')}/{stamp}", config)
    model, path = fitted_model(spark, folder, "train", config)
    sample = sampling.sample_applicants(feature_table_written(spark, folder), explained)
    contrib = explain_rows(spark, model, path, sample)
    ranked = _mean_abs(contrib).withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("mean_abs_contribution"), "feature")).cast("int"))
    return tag_groups(ranked).select("rank", "feature", "feature_group", "mean_abs_contribution")
