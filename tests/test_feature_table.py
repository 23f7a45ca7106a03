import pytest
from pyspark.sql import functions as F

from riskspark.functions.catalogue import catalogued_names, feature_group
from riskspark.operators.feature_table import build_features
from riskspark.plans import features


def test_feature_table_keeps_every_application_row(spark, odd):
    ft = features.feature_table(spark, odd)
    apps = features.cleaned(spark, odd, "application_train")
    assert ft.count() == apps.count()
    assert len([c for c in ft.columns if c not in apps.columns]) == 85
    numeric = [c for c, t in ft.dtypes if t in ("bigint", "double")]
    nulls = ft.agg(*[F.count_if(F.col(c).isNull() | F.isnan(F.col(c).cast("double"))).alias(c) for c in numeric]).first()
    assert sum(nulls) == 0


def test_absent_histories_get_catalogued_constants(spark, odd):
    apps = features.cleaned(spark, odd, "application_train")
    bureau = features.cleaned(spark, odd, "bureau")
    ft = build_features({"application_train": apps, "bureau": bureau})
    extra = [c for c in ft.columns if c not in apps.columns]
    assert len(extra) == 18 + 8 + 8 + 13
    r = ft.first()
    assert r["cc_payment_consistency"] == 1.0 and r["cc_payment_behavior_score"] == 1.0
    assert r["prev_app_count"] == 0 and r["installments_count"] == 0
    with pytest.raises(ValueError):
        build_features({"application_train": apps})


def test_applicant_without_cards_gets_zero_scores(spark, odd):
    ft = features.feature_table(spark, odd)
    no_cards = ft.filter(F.col("cc_active_months") == 0).select("cc_payment_consistency", "cc_payment_behavior_score")
    assert no_cards.count() > 0
    assert no_cards.filter((F.col("cc_payment_consistency") != 0) | (F.col("cc_payment_behavior_score") != 0)).count() == 0


def test_catalogue_tags():
    assert feature_group("bureau_credit_count") == "bureau"
    assert feature_group("bureau_sum_AMT_CREDIT_SUM") == "unknown"
    assert len(catalogued_names()) == 55


def test_scoring_row_does_not_depend_on_its_batch(spark, odd, tmp_path):
    import os

    import pyarrow.parquet as pq

    test_rows = pq.read_table(os.path.join(odd, "application_test.parquet"))
    key = test_rows.column("SK_ID_CURR")[0].as_py()
    for name in os.listdir(odd):
        if name != "application_test.parquet":
            os.symlink(os.path.join(odd, name), tmp_path / name)
    pq.write_table(test_rows.slice(0, 1), tmp_path / "application_test.parquet")
    together = features.feature_table(spark, odd, spine="application_test").filter(F.col("SK_ID_CURR") == key)
    alone = features.feature_table(spark, str(tmp_path), spine="application_test")
    assert alone.count() == 1
    assert together.dropDuplicates().collect() == alone.collect()
