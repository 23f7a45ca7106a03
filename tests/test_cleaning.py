from pyspark.sql import functions as F

from riskspark.operators.cleaning import apply_cleaning, clean_table, fit_cleaning
from riskspark.sources.schemas import declared_schema
from riskspark.sources.tables import load_table


def _apps(spark, rows, ddl):
    return spark.createDataFrame(rows, ddl)


def test_median_fill_ignores_unparsable_text(spark):
    df = _apps(spark, [(1, 0, "1"), (2, 0, "2"), (3, 0, "3"), (4, 0, "10"), (5, 0, "abc"), (6, 0, None)],
               "SK_ID_CURR long, TARGET long, AMT_CREDIT string")
    out = {r["SK_ID_CURR"]: r["AMT_CREDIT"] for r in clean_table("application_train", df).collect()}
    assert out[5] == 2.5 and out[6] == 2.5 and out[4] == 10.0


def test_all_missing_columns_take_fallbacks(spark):
    apps = _apps(spark, [(1, 0, None, None)], "SK_ID_CURR long, TARGET long, AMT_CREDIT double, EXT_SOURCE_1 double")
    r = clean_table("application_train", apps).first()
    assert r["AMT_CREDIT"] == 0.0 and r["EXT_SOURCE_1"] == 0.5
    prev = spark.createDataFrame([(1, 1, None, None)],
                                 "SK_ID_PREV long, SK_ID_CURR long, RATE_DOWN_PAYMENT double, CNT_PAYMENT double")
    r = clean_table("previous_application", prev).first()
    assert r["RATE_DOWN_PAYMENT"] == 0.15 and r["CNT_PAYMENT"] == 12


def test_employment_sentinel_is_missing_before_the_median(spark):
    df = _apps(spark, [(1, 0, -100), (2, 0, -201), (3, 0, 365243), (4, 0, None)],
               "SK_ID_CURR long, TARGET long, DAYS_EMPLOYED long")
    fit = fit_cleaning("application_train", df)
    assert fit.medians["DAYS_EMPLOYED"] == -150.5
    out = {r["SK_ID_CURR"]: r["DAYS_EMPLOYED"] for r in apply_cleaning("application_train", df, fit).collect()}
    assert out == {1: -100, 2: -201, 3: -150, 4: -150}


def test_text_flags_read_exactly_y(spark):
    df = _apps(spark, [(1, 0, "Y"), (2, 0, "N"), (3, 0, None), (4, 0, "y")],
               "SK_ID_CURR long, TARGET long, FLAG_OWN_CAR string")
    out = {r["SK_ID_CURR"]: r["FLAG_OWN_CAR"] for r in clean_table("application_train", df).collect()}
    assert out == {1: 1, 2: 0, 3: 0, 4: 0}


def test_text_rules_and_numeric_mode_text(spark):
    df = _apps(spark, [(1, 0, None, 0.0003, "Family "), (2, 0, "XNA", None, None), (3, 0, "a", 1.0, "family")],
               "SK_ID_CURR long, TARGET long, ORGANIZATION_TYPE string, APARTMENTS_MODE double, NAME_TYPE_SUITE string")
    out = {r["SK_ID_CURR"]: r for r in clean_table("application_train", df).collect()}
    assert out[1]["ORGANIZATION_TYPE"] == "Unknown" and out[1]["APARTMENTS_MODE"] == "0.0003"
    assert out[2]["APARTMENTS_MODE"] == "Unknown" and out[3]["APARTMENTS_MODE"] == "1.0"
    assert out[1]["NAME_TYPE_SUITE"] == "Family " and out[3]["NAME_TYPE_SUITE"] == "family"


def test_numbers_in_text_are_trimmed_and_junk_is_missing(spark):
    df = _apps(spark, [(1, 0, " 7 "), (2, 0, "7.0"), (3, 0, "1O"), (4, 0, ""), (5, 0, "n/a")],
               "SK_ID_CURR long, TARGET long, AMT_REQ_CREDIT_BUREAU_YEAR string")
    out = {r["SK_ID_CURR"]: r["AMT_REQ_CREDIT_BUREAU_YEAR"] for r in clean_table("application_train", df).collect()}
    assert out == {1: 7, 2: 7, 3: 0, 4: 0, 5: 0}


def test_history_presets(spark):
    bb = spark.createDataFrame([(1, None, None), (1, -2, "C")], "SK_ID_BUREAU long, MONTHS_BALANCE long, STATUS string")
    assert sorted(tuple(r) for r in clean_table("bureau_balance", bb).collect()) == [(1, -2, "C"), (1, 0, "X")]
    inst = spark.createDataFrame([(1, 1, 1.0, 1, -3.7, None, float("nan"), 5.0)],
                                 declared_schema("installments_payments"))
    r = clean_table("installments_payments", inst).first()
    assert r["DAYS_INSTALMENT"] == -3 and r["DAYS_ENTRY_PAYMENT"] == 0 and r["AMT_INSTALMENT"] == 0.0


def test_cleaning_twice_changes_nothing_and_drops_no_row(spark, odd):
    for table in ("application_train", "bureau", "previous_application", "installments_payments",
                  "credit_card_balance", "bureau_balance"):
        raw = load_table(spark, odd, table)
        once = clean_table(table, raw)
        twice = clean_table(table, once)
        assert once.count() == raw.count()
        assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_cleaned_numbers_have_no_missing_values(spark, odd):
    cleaned = clean_table("application_train", load_table(spark, odd, "application_train"))
    numeric = [c for c, t in cleaned.dtypes if t in ("bigint", "double")]
    row = cleaned.agg(*[F.count_if(F.col(c).isNull() | F.isnan(F.col(c).cast("double"))).alias(c)
                        for c in numeric]).first()
    assert all(v == 0 for v in row), {k: v for k, v in row.asDict().items() if v}
