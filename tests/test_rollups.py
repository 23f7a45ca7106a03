import pytest
from pyspark.sql import functions as F

from riskspark.operators import rollups
from riskspark.operators.cleaning import clean_table
from riskspark.plans import extended, features
from riskspark.plans.oracles import sql_text
from riskspark.sources.schemas import declared_schema

from conftest import assert_same_rows


def _table(spark, table, rows):
    schema = declared_schema(table)
    names = list(rows[0].keys())
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    df = spark.createDataFrame(full, schema)
    assert set(names) <= set(df.columns)
    return clean_table(table, df)


def test_bureau_counts_debt_and_utilisation(spark):
    b = _table(spark, "bureau", [
        {"SK_ID_CURR": 1, "SK_ID_BUREAU": 1, "AMT_CREDIT_SUM_DEBT": 100.0, "AMT_CREDIT_SUM_LIMIT": 0.0, "CREDIT_ACTIVE": "Active"},
        {"SK_ID_CURR": 1, "SK_ID_BUREAU": 2, "AMT_CREDIT_SUM_DEBT": 50.0, "AMT_CREDIT_SUM_LIMIT": 300.0, "CREDIT_ACTIVE": "Closed"},
        {"SK_ID_CURR": 1, "SK_ID_BUREAU": 3, "AMT_CREDIT_SUM_DEBT": None, "AMT_CREDIT_SUM_LIMIT": None, "CREDIT_ACTIVE": "Sold"},
        {"SK_ID_CURR": 2, "SK_ID_BUREAU": 4, "AMT_CREDIT_SUM_DEBT": 100.0, "AMT_CREDIT_SUM_LIMIT": 0.0, "CREDIT_ACTIVE": "active"},
    ])
    out = {r["SK_ID_CURR"]: r for r in rollups.bureau_features(b).collect()}
    r = out[1]
    assert r["bureau_credit_count"] == 3 and r["bureau_total_debt"] == 150.0
    assert r["bureau_mean_AMT_CREDIT_SUM_DEBT"] == 50.0 and r["bureau_credit_utilization_ratio"] == 0.5
    assert r["bureau_active_credit_count"] == 1 and r["bureau_closed_credit_count"] == 1
    assert out[2]["bureau_credit_utilization_ratio"] == 0.0 and out[2]["bureau_active_credit_count"] == 0


def test_previous_approval_rate(spark):
    p = _table(spark, "previous_application", [
        {"SK_ID_CURR": 1, "SK_ID_PREV": i, "NAME_CONTRACT_STATUS": s, "AMT_CREDIT": 10.0}
        for i, s in enumerate(["Approved", "Approved", "Refused", "Canceled"])
    ])
    r = rollups.previous_application_features(p).first()
    assert (r["prev_app_approved_count"], r["prev_app_refused_count"], r["prev_app_approval_rate"]) == (2, 1, 0.5)


def test_installment_lateness_and_consistency(spark):
    i = _table(spark, "installments_payments", [
        {"SK_ID_PREV": 1, "SK_ID_CURR": 1, "NUM_INSTALMENT_NUMBER": 1, "AMT_INSTALMENT": 100.0, "AMT_PAYMENT": 100.0,
         "DAYS_INSTALMENT": -60.0, "DAYS_ENTRY_PAYMENT": -65.0},
        {"SK_ID_PREV": 1, "SK_ID_CURR": 1, "NUM_INSTALMENT_NUMBER": 2, "AMT_INSTALMENT": 100.0, "AMT_PAYMENT": 50.0,
         "DAYS_INSTALMENT": -30.0, "DAYS_ENTRY_PAYMENT": -20.0},
        {"SK_ID_PREV": 1, "SK_ID_CURR": 1, "NUM_INSTALMENT_NUMBER": 3, "AMT_INSTALMENT": 100.0, "AMT_PAYMENT": None,
         "DAYS_INSTALMENT": -10.0, "DAYS_ENTRY_PAYMENT": None},
        {"SK_ID_PREV": 2, "SK_ID_CURR": 2, "NUM_INSTALMENT_NUMBER": 1, "AMT_INSTALMENT": 0.0, "AMT_PAYMENT": 5.0,
         "DAYS_INSTALMENT": -1.0, "DAYS_ENTRY_PAYMENT": -1.0},
    ])
    out = {r["SK_ID_CURR"]: r for r in rollups.installments_features(i).collect()}
    r = out[1]
    assert r["installments_payment_ratio"] == 0.5 and r["installments_payment_consistency"] == pytest.approx(2 / 3)
    assert r["installments_late_payment_count"] == 2 and r["installments_avg_days_late"] == 5.0
    assert r["installments_max_days_late"] == 10 and r["installments_total_paid"] == 150.0
    single = out[2]
    assert single["installments_payment_consistency"] == 1.0 and single["installments_std_AMT_PAYMENT"] == 0.0
    assert single["installments_payment_ratio"] == 0.0


def test_card_utilisation_consistency_and_behaviour(spark):
    c = _table(spark, "credit_card_balance", [
        {"SK_ID_PREV": 1, "SK_ID_CURR": 1, "MONTHS_BALANCE": -m, "AMT_BALANCE": bal, "AMT_CREDIT_LIMIT_ACTUAL": lim,
         "AMT_PAYMENT_CURRENT": paid, "AMT_INST_MIN_REGULARITY": 10.0, "SK_DPD": dpd, "NAME_CONTRACT_STATUS": "Active"}
        for m, (bal, lim, paid, dpd) in enumerate([(50.0, 100, 10.0, 0), (100.0, 100, 20.0, 0), (30.0, 0, 30.0, 3)], 1)
    ])
    r = rollups.credit_card_features(c).first()
    assert r["cc_avg_balance_utilization"] == 0.5 and r["cc_payment_consistency"] == pytest.approx(0.5)
    assert r["cc_payment_behavior_score"] == pytest.approx(0.25) and r["cc_active_months"] == 3
    assert r["cc_balance_count"] == 3 and len(rollups.credit_card_features(c).columns) == 41


@pytest.mark.parametrize("folder_fixture", ["sf01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (features.bureau_rollup, "bureau_rollup"),
    (features.previous_application_rollup, "previous_application_rollup"),
    (features.installments_rollup, "installments_rollup"),
    (features.credit_card_rollup, "credit_card_rollup"),
    (extended.payment_timing, "payment_timing"),
    (extended.payment_seasonality, "payment_seasonality"),
    (extended.application_recency, "application_recency"),
    (extended.card_volatility, "card_volatility"),
    (extended.category_preference, "category_preference"),
    (extended.category_distribution, "category_distribution"),
    (extended.bureau_balance_features, "bureau_balance_rollup"),
    (extended.credit_limit_changes, "credit_limit_changes"),
    (features.history_coverage, "history_coverage"),
    (features.orphan_history, "orphan_history"),
    (features.cleaned_installments, "cleaned_installments"),
    (features.cleaned_bureau_balance, "cleaned_bureau_balance"),
    (extended.applicant_history_timeline, "history_timeline"),
    (features.imputation_medians, "fill_medians"),
    (features.cleaned_bureau, "cleaned_bureau"),
    (features.cleaned_card_months, "cleaned_card_months"),
    (features.cleaned_previous_applications, "cleaned_previous_applications"),
])
def test_jobs_match_sql(spark, request, folder_fixture, job, sql):
    folder = request.getfixturevalue(folder_fixture)
    assert_same_rows(job(spark, folder), sql_text(sql), folder)


def test_rollup_ignores_partitioning(spark, sf01):
    cleaned = features.cleaned(spark, sf01, "installments_payments")
    a = rollups.installments_features(cleaned)
    b = rollups.installments_features(cleaned.repartition(13, F.rand(5)))
    cols = [c for c in a.columns if c != "SK_ID_CURR"]
    j = a.alias("a").join(b.alias("b"), "SK_ID_CURR")
    bad = j.filter(" OR ".join(f"abs(a.{c} - b.{c}) > 1e-9 * (1 + abs(a.{c}))" for c in cols)).count()
    assert bad == 0 and a.count() == b.count()


@pytest.mark.parametrize("job", [features.bureau_rollup, features.previous_application_rollup,
                                 features.installments_rollup, features.credit_card_rollup])
def test_each_rollup_shuffles_once_after_partial_aggregation(spark, odd, job):
    df = job(spark, odd)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_" in plan
