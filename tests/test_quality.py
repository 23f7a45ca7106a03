from riskspark.operators.quality import validate_table, repeated_rows
from riskspark.plans import quality
from riskspark.plans.oracles import sql_text

from conftest import assert_same_rows


def _findings(df):
    return {(r["check"], r["column_name"]): (r["severity"], r["violations"]) for r in df.collect()}


def test_valid_invalid_and_warned_tables(spark):
    ok = spark.createDataFrame([(1, 0), (2, 1)], "SK_ID_CURR long, TARGET long")
    assert _findings(validate_table(ok, "t", label="TARGET")) == {}
    bad = spark.createDataFrame([(1, 0), (2, 2)], "SK_ID_CURR long, TARGET long")
    assert _findings(validate_table(bad, "t", label="TARGET"))[("invalid_label", "TARGET")] == ("error", 1)
    repeated = spark.createDataFrame([(1, 0), (1, 0)], "SK_ID_CURR long, TARGET long")
    f = _findings(validate_table(repeated, "t", label="TARGET"))
    assert f == {("duplicate_key", "SK_ID_CURR"): ("warning", 1)}


def test_missing_and_empty(spark):
    empty = spark.createDataFrame([], "TARGET long, AMT_X double")
    f = _findings(validate_table(empty, "t", label="TARGET"))
    assert f[("empty_table", None)] == ("error", 1) and f[("missing_column", "SK_ID_CURR")] == ("error", 1)


def test_repeated_rows_count_copies_and_conflicts(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (2, None), (2, None)], "k long, v string")
    r = repeated_rows(df, "t", ["k"]).first()
    assert (r["total_rows"], r["distinct_rows"], r["repeated_rows"], r["keys_with_conflict"]) == (5, 3, 2, 1)


def test_label_distribution_matches_sql(spark, odd):
    assert_same_rows(quality.target_distribution(spark, odd), sql_text("label_distribution"), odd)


def test_approx_distinct_is_within_five_percent(spark, sf01):
    from riskspark.sources.tables import load_table
    from pyspark.sql import functions as F

    approx = {(r["table_name"], r["column_name"]): r["approx_distinct"]
              for r in quality.approx_distinct_counts(spark, sf01).collect()}
    for table in ("application_train", "installments_payments"):
        df = load_table(spark, sf01, table)
        exact = df.agg(*[F.count_distinct(F.col(c)).alias(c) for c in df.columns]).first()
        for c in df.columns:
            assert abs(approx[(table, c)] - exact[c]) <= 0.05 * exact[c], (table, c)


def test_population_stability_matches_a_hand_computation(spark):
    import math

    from pyspark.sql import functions as F

    from riskspark.operators.quality import population_stability

    expected = spark.createDataFrame([(float(i),) for i in range(100)], "x double")
    actual = spark.createDataFrame([(float(i),) for i in range(50, 150)], "x double")
    r = population_stability(expected, actual, ["x"], bins=2).first()
    edge = expected.agg(F.percentile_approx("x", [0.5], 10000)).first()[0][0]
    pe = [sum(1 for i in range(100) if i <= edge) / 100, sum(1 for i in range(100) if i > edge) / 100]
    pa = [sum(1 for i in range(50, 150) if i <= edge) / 100, sum(1 for i in range(50, 150) if i > edge) / 100]
    floored = [(max(a, 1e-6), max(e, 1e-6)) for a, e in zip(pa, pe)]
    psi = sum((a - e) * math.log(a / e) for a, e in floored)
    assert r["bins"] == 2 and abs(r["psi"] - psi) < 1e-12 and r["drift"] == "major"


def test_delivered_types_are_checked_before_any_cast(spark, tmp_path):
    from riskspark.plans import quality as jobs

    spark.createDataFrame([("1", "0", 5.0), ("x", "2", None)], "SK_ID_CURR string, TARGET string, AMT_CREDIT double").write.parquet(
        str(tmp_path / "application_train.parquet"))
    table = jobs.load_table(spark, str(tmp_path), "application_train", as_delivered=True)
    found = {(r["check"], r["column_name"], r["violations"]) for r in jobs.quality.validate_table(table, "application_train", label="TARGET").collect()}
    assert found == {("non_integer_key", "SK_ID_CURR", 1), ("non_integer_label", "TARGET", 1), ("invalid_label", "TARGET", 1)}
    types = {r["column_name"]: r["data_type"] for r in jobs.quality.profile_table(table, "application_train").collect()}
    assert types == {"SK_ID_CURR": "string", "TARGET": "string", "AMT_CREDIT": "double"}
