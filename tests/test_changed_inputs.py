import os
import shutil

import pytest
from pyspark.sql import functions as F
from riskspark.operators.model import CreditModel, ModelConfig, train
from riskspark.operators.quality import validate_table
from riskspark.plans import features
from riskspark.sources.schemas import declared_schema
from riskspark.sources.tables import read_csv_table


def test_features_and_medians_follow_changed_tables(spark, sf001, tmp_path):
    folder = tmp_path / "credit"
    shutil.copytree(sf001, folder)
    before = features.build_feature_table(spark, str(folder)).count()
    medians = features.imputation_medians(spark, str(folder)).collect()
    fewer = spark.read.parquet(os.path.join(sf001, "application_train.parquet")).limit(20).toPandas()
    os.chmod(folder, 0o755)
    os.chmod(folder / "application_train.parquet", 0o644)
    fewer.to_parquet(folder / "application_train.parquet")
    assert features.build_feature_table(spark, str(folder)).count() == 20 < before
    assert features.imputation_medians(spark, str(folder)).collect() != medians


def test_csv_keys_and_numbers(spark, tmp_path):
    path = tmp_path / "application_train.csv"
    path.write_text("SK_ID_CURR,TARGET,AMT_CREDIT\n9007199254740993,-3.7,12d\n5,1,1e3\n")
    rows = read_csv_table(spark, str(path), declared_schema("application_train")).collect()
    assert [(r["SK_ID_CURR"], r["TARGET"], r["AMT_CREDIT"]) for r in rows] == [(9007199254740993, -3, None), (5, 1, 1000.0)]


def small_features(spark):
    rows = [(i, i % 3 == 0, float(i % 7), "seen" if i % 2 else "other") for i in range(90)]
    return spark.createDataFrame(rows, "SK_ID_CURR long, TARGET boolean, amount double, kind string").withColumn("TARGET", F.col("TARGET").cast("int"))


def test_codes_come_from_the_rows_trained_on_and_bare_models_do_not_score(spark, tmp_path):
    rows = small_features(spark)
    model = train(rows, ModelConfig(n_rounds=2))
    assert "new" not in model.codes["kind"]
    assert model.features(rows.limit(1).withColumn("kind", F.lit("new"))).first()["features"][1] == -1
    model.save(str(tmp_path / "bare"), with_side_files=False)
    with pytest.raises(ValueError, match="names of its features"):
        CreditModel.load(str(tmp_path / "bare")).score(rows)


def test_missing_days_are_not_positive(spark):
    rows = spark.createDataFrame([(1, 0, float("nan")), (2, 1, 5.0)], "SK_ID_CURR long, TARGET int, DAYS_BIRTH double")
    found = [r for r in validate_table(rows, "application_train").collect() if "DAYS_BIRTH" in str(r)]
    assert len(found) == 1 and found[0]["violations"] == 1
