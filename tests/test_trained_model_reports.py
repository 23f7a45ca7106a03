import pytest

from riskspark.operators.model import ModelConfig
from riskspark.plans import modelling

FEW_ROUNDS = ModelConfig(n_rounds=4, max_bins=32)


def test_reports_describe_the_held_out_applicants(spark, sf01):
    metrics = modelling.holdout_train_evaluate(spark, sf01, config=FEW_ROUNDS).first()
    report = {r["label"]: r for r in modelling.model_class_report(spark, sf01, FEW_ROUNDS).collect()}
    assert set(report) == {"0", "1", "accuracy", "macro avg", "weighted avg"}
    assert all(r["predicted_0"] + r["predicted_1"] == r["support"] for r in report.values())
    assert report["accuracy"]["support"] == metrics["n_test"]
    assert report["1"]["recall"] == metrics["recall"] and report["accuracy"]["f1_score"] == metrics["accuracy"]
    points = sorted((r["point_order"], r["fpr"], r["tpr"]) for r in modelling.model_roc_curve(spark, sf01, FEW_ROUNDS).collect())
    assert points[0] == (0, 0, 0) and points[-1][1:] == (1, 1)
    area = sum((b[1] - a[1]) * (a[2] + b[2]) / 2 for a, b in zip(points, points[1:]))
    assert area == pytest.approx(metrics["roc_auc"])


def test_early_stopping_watches_applicants_that_are_not_fitted(spark, sf01):
    row = modelling.early_stopped_training(spark, sf01, config=FEW_ROUNDS).first()
    people = modelling.stratified_split(spark, sf01).count()
    assert row["fitted_applicants"] + row["watching_applicants"] + row["test_applicants"] == people
    assert 1 <= row["best_round"] <= row["rounds_done"] == 4


def test_rounds_curve_marks_one_best_round(spark, sf01):
    rows = modelling.boosting_rounds_curve(spark, sf01, FEW_ROUNDS).collect()
    assert sorted(r["round"] for r in rows) == [1, 2, 3, 4]
    best, = (r for r in rows if r["is_best"])
    assert best["test_auc"] == max(r["test_auc"] for r in rows)


def test_dashboard_run_saves_a_version_with_its_metrics(spark, sf01, tmp_path):
    from riskspark.operators.model import CreditModel

    ranked = modelling.dashboard_model_run(spark, sf01, 50, str(tmp_path), FEW_ROUNDS).toPandas()
    version, = tmp_path.iterdir()
    saved = CreditModel.load(f"{version}/model", spark.newSession())
    assert sorted(ranked["rank"]) == list(range(1, len(saved.feature_names) + 1)) and 0 <= saved.metrics["roc_auc"] <= 1


def test_saved_model_scores_as_before(spark, sf01, monkeypatch):
    fitted = modelling.fitted_model
    monkeypatch.setattr(modelling, "fitted_model", lambda spark, folder, part="all", config=None: fitted(spark, folder, part, FEW_ROUNDS))
    found = modelling.model_save_reload(spark, sf01).toPandas()
    assert len(found) == modelling.feature_table_written(spark, sf01).count() and (found.probability_before == found.probability_after).all()
    scores = modelling.score_scenarios(spark, sf01).toPandas()
    assert scores.scenario_id.is_unique and scores.probability.between(0, 1).all() and scores.risk.notna().all()
    batch = modelling.batch_score_applications(spark, sf01).toPandas()
    assert (batch.predicted == (batch.probability > 0.5)).all() or (batch.predicted == (batch.probability >= 0.5)).all()
    top = modelling.contribution_importance(spark, sf01).toPandas()
    assert sorted(top["rank"]) == list(range(1, 21)) and top.sort_values("rank").mean_abs_contribution.is_monotonic_decreasing


def test_a_model_is_fitted_once_per_session(spark, sf01):
    config = ModelConfig(n_rounds=2)
    assert modelling.fitted_model(spark, sf01, config=config)[1] == modelling.fitted_model(spark, sf01, config=config)[1]
