from pyspark.sql import functions as F

from riskspark.operators import sampling


def _people(spark, neg=90, pos=10):
    rows = [(i, 0) for i in range(neg)] + [(1000 + i, 1) for i in range(pos)]
    return spark.createDataFrame(rows, "SK_ID_CURR long, TARGET long")


def test_class_weights_balance_the_rarer_class(spark):
    w = {r["TARGET"]: (r["count"], r["weight"]) for r in sampling.class_weights(_people(spark)).collect()}
    assert w == {0: (90, 1.0), 1: (10, 9.0)}


def test_split_and_folds_keep_the_label_mix(spark):
    people = sampling.applicants(_people(spark))
    split = sampling.stratified_split(people, 0.2, 42)
    test = {r["TARGET"]: r["n"] for r in split.filter("is_test").groupBy("TARGET").agg(F.count("*").alias("n")).collect()}
    assert test == {0: 18, 1: 2}
    folds = sampling.stratified_folds(people, 5, 42)
    sizes = {(r["TARGET"], r["fold"]): r["n"] for r in folds.groupBy("TARGET", "fold").agg(F.count("*").alias("n")).collect()}
    assert all(sizes[(0, f)] == 18 and sizes[(1, f)] == 2 for f in range(5))


def test_split_ignores_row_order_and_partitioning(spark):
    people = sampling.applicants(_people(spark, 500, 60))
    a = {r["SK_ID_CURR"] for r in sampling.stratified_split(people, 0.2, 42).filter("is_test").collect()}
    shuffled = people.repartition(7, F.rand(3))
    b = {r["SK_ID_CURR"] for r in sampling.stratified_split(shuffled, 0.2, 42).filter("is_test").collect()}
    c = {r["SK_ID_CURR"] for r in sampling.stratified_split(people, 0.2, 7).filter("is_test").collect()}
    assert a == b and a != c


def test_sample_takes_exactly_n_distinct_applicants(spark):
    df = _people(spark).unionByName(_people(spark).limit(5))
    s = sampling.sample_applicants(df, 30, 42)
    assert s.count() == 30 and s.select("SK_ID_CURR").distinct().count() == 30
    assert sampling.sample_applicants(df, 1000, 42).count() == 100


def test_split_is_the_same_in_every_evaluation(spark, odd):
    from riskspark.plans import features
    from riskspark.plans.modelling import train_side

    ft = features.feature_table(spark, odd)
    train_rows, test_rows = train_side(ft)
    assert train_rows.count() + test_rows.count() == ft.count()
    a = {r["SK_ID_CURR"] for r in test_rows.select("SK_ID_CURR").collect()}
    b = {r["SK_ID_CURR"] for r in test_rows.select("SK_ID_CURR").collect()}
    t = {r["SK_ID_CURR"] for r in train_rows.select("SK_ID_CURR").collect()}
    assert a == b and not (a & t)
