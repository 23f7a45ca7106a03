import math

from pyspark.sql import functions as F

from riskspark.operators.history_store import HISTORY_KEYS, HistoryStore
from riskspark.plans.features import cleaned, feature_table_written
from riskspark.sources.tables import load_table


def alike(found, expected):
    """Whether two feature tables hold the same rows, up to rounding."""
    key = lambda row: tuple((v is None, v if v is not None else 0) for v in row if not isinstance(v, float))
    a, b = (sorted(map(tuple, f.select(expected.columns).collect()), key=key) for f in (found, expected))
    same = lambda x, y: x == y or (isinstance(x, float) and isinstance(y, float) and (math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9) or x != x and y != y))
    return len(a) == len(b) and all(same(x, y) for r, s in zip(a, b) for x, y in zip(r, s))


def test_refreshed_features_equal_those_built_anew(spark, sf001, tmp_path):
    given = {t: load_table(spark, sf001, t) for t in HISTORY_KEYS}
    applications, expected = cleaned(spark, sf001, "application_train"), feature_table_written(spark, sf001)
    # The older state lacks every fifth key and has other amounts for every seventh; one bureau credit is to be withdrawn.
    before, changes = {}, {}
    for table, rows in given.items():
        key = HISTORY_KEYS[table]
        amounts = [(F.when(F.col(key) % 7 == 0, F.col(c) * 3).otherwise(F.col(c))).alias(c) if c.startswith("AMT_") else F.col(c) for c in rows.columns]
        before[table] = rows.where(F.col(key) % 5 != 0).select(amounts)
        changed = rows.where((F.col(key) % 5 == 0) | (F.col(key) % 7 == 0))
        changes[table] = changed.select(key), changed
    extra = given["bureau"].limit(1).withColumn("SK_ID_BUREAU", F.lit(-9).cast("long")).withColumn("AMT_CREDIT_SUM", F.lit(1e12))
    before["bureau"] = before["bureau"].unionByName(extra)
    changes["bureau"] = changes["bureau"][0].union(spark.createDataFrame([(-9,)], "SK_ID_BUREAU long")), changes["bureau"][1]

    store = HistoryStore(spark, str(tmp_path), buckets=4)
    assert not alike(store.create(applications, before), expected)
    assert alike(store.refresh(1, changes), expected)
    assert alike(store.refresh(1, changes), expected)  # as after a stop
    assert alike(store.refresh(2, changes), expected)
    # A delivery that only withdraws a key brings no rows.
    nothing = {"bureau": (spark.createDataFrame([(-9,)], "SK_ID_BUREAU long"), given["bureau"].limit(0))}
    assert alike(store.refresh(3, nothing), expected)
