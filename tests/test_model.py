import pytest
from pyspark.sql import functions as F
from riskspark.operators.encoding import codes_to_dict, encode_text, fit_category_codes
from riskspark.operators.model import CreditModel, ModelConfig, feature_importance, train, tree_nodes
from riskspark.plans import features


@pytest.fixture(scope="module")
def small_model(spark, sf01, tmp_path_factory):
    ft = features.feature_table(spark, sf01).persist()
    model = train(ft, ModelConfig(n_rounds=8))
    path = str(tmp_path_factory.mktemp("model"))
    model.save(path)
    return ft, model, path


def test_codes_sort_by_code_point_and_unseen_is_minus_one(spark):
    df = spark.createDataFrame([("b",), ("a",), ("Unknown",), ("c",), ("B",)], "t string")
    codes = codes_to_dict(fit_category_codes(df, ["t"]))
    assert codes["t"] == {"B": 0, "Unknown": 1, "a": 2, "b": 3, "c": 4}
    other = spark.createDataFrame([("c",), ("z",), (None,)], "t string")
    assert [r["t"] for r in encode_text(other, codes, ["t"]).collect()] == [4.0, -1.0, None]


def test_numbers_held_as_text_sort_by_value_with_unknown_last(spark):
    df = spark.createDataFrame([("0.5",), ("10.0",), ("Unknown",), ("2.0",)], "m string")
    codes = codes_to_dict(fit_category_codes(df, ["m"], ["m"]))
    assert codes["m"] == {"0.5": 0, "2.0": 1, "10.0": 2, "Unknown": 3}


def test_training_rejects_one_class_and_empty_input(spark):
    one = spark.createDataFrame([(1, 0, 1.0), (2, 0, 2.0)], "SK_ID_CURR long, TARGET long, x double")
    with pytest.raises(ValueError):
        train(one, ModelConfig(n_rounds=2))
    with pytest.raises(ValueError):
        train(one.limit(0), ModelConfig(n_rounds=2))


def test_model_scores_survive_save_and_load(spark, small_model):
    ft, model, path = small_model
    before = model.score(ft).select("SK_ID_CURR", F.col("probability").alias("a"))
    after = CreditModel.load(path).score(ft).select("SK_ID_CURR", F.col("probability").alias("b"))
    assert before.join(after, "SK_ID_CURR").filter(F.col("a") != F.col("b")).count() == 0
    assert before.filter((F.col("a") < 0) | (F.col("a") > 1)).count() == 0


def test_a_row_scores_the_same_alone(spark, small_model):
    ft, model, _ = small_model
    key = ft.select("SK_ID_CURR").first()[0]
    alone = model.score(ft.filter(F.col("SK_ID_CURR") == key)).first()["probability"]
    batch = model.score(ft).filter(F.col("SK_ID_CURR") == key).first()["probability"]
    assert alone == batch


def test_split_counts_add_up_to_inner_nodes(spark, small_model):
    _, model, path = small_model
    imp = feature_importance(spark, path, model.feature_names)
    inner = tree_nodes(spark, path).filter(F.col("feature") >= 0).count()
    assert imp.agg(F.sum("split_count")).first()[0] == inner
    assert imp.count() == len(model.feature_names)
    assert imp.agg(F.sum("gain_share")).first()[0] == pytest.approx(1.0)


@pytest.mark.parametrize("limit", [50_000, 100])
def test_many_text_values_are_encoded_without_an_expression_each_or_a_shuffle(spark, monkeypatch, limit):
    monkeypatch.setattr("riskspark.operators.encoding.INLINE_CODE_LIMIT", limit)
    values = [f"é'\\\"{i}" for i in range(3_000)]
    codes = {"t": {v: i for i, v in enumerate(values)}, "u": {"": 0, "a": 1}}
    rows = spark.createDataFrame([(v, "a") for v in values] + [("new", ""), (None, None), ("", "A")], "t string, u string")
    built = []
    monkeypatch.setattr(F, "lit", lambda v, lit=F.lit: built.append(v) or lit(v))
    encoded = encode_text(rows, codes, ["t", "u"])
    assert len(built) < 20
    assert sorted(map(tuple, encoded.collect()), key=str) == sorted(
        [(float(i), 1.0) for i in range(3_000)] + [(-1.0, 0.0), (None, None), (-1.0, -1.0)], key=str)
    assert "Exchange hashpartitioning" not in encoded._jdf.queryExecution().executedPlan().toString()
