import itertools

import pytest

from riskspark.functions.columns import format_currency, format_percentage, risk_band, band_advice
from riskspark.plans import evaluation
from riskspark.plans.oracles import sql_text
from pyspark.sql import functions as F

from conftest import assert_same_rows


def _scored(spark, pairs):
    return spark.createDataFrame([(i, l, s) for i, (l, s) in enumerate(pairs)], "SK_ID_CURR long, label long, score double")


def _brute_auc(pairs):
    pos = [s for l, s in pairs if l == 1]
    neg = [s for l, s in pairs if l == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


def _brute_curve(pairs):
    P = sum(1 for l, _ in pairs if l == 1)
    N = len(pairs) - P
    scores = sorted({s for _, s in pairs}, reverse=True)
    pts = [(s, sum(1 for l, x in pairs if l == 0 and x >= s), sum(1 for l, x in pairs if l == 1 and x >= s)) for s in scores]
    keep = []
    for i, p in enumerate(pts):
        if i in (0, len(pts) - 1):
            keep.append(p)
            continue
        a, b = pts[i - 1], pts[i + 1]
        if b[1] - 2 * p[1] + a[1] != 0 or b[2] - 2 * p[2] + a[2] != 0:
            keep.append(p)
    return [(float("inf"), 0.0, 0.0)] + [(s, fp / N, tp / P) for s, fp, tp in keep]


def test_bands_edges_and_advice(spark):
    df = spark.createDataFrame([(0.25,), (0.3,), (0.69,), (0.7,), (None,)], "p double")
    out = [(r[0], r[1]) for r in df.select(risk_band(F.col("p")).alias("r")).select(
        "r", band_advice(F.col("r"))).collect()]
    assert out == [("Low", "approve"), ("Medium", "review"), ("Medium", "review"), ("High", "decline"), (None, None)]


def test_report_formats(spark):
    df = spark.createDataFrame([(150000.5, 0.1234), (-1234.5, 0.00125), (0.125, 0.5)], "a double, r double")
    out = df.select(format_currency(F.col("a")), format_percentage(F.col("r"))).collect()
    assert [tuple(r) for r in out] == [("$150,000.50", "12.34%"), ("$-1,234.50", "0.12%"), ("$0.12", "50.00%")]


@pytest.mark.parametrize("job,sql", [
    (evaluation.roc_auc_report, "stand_in_score_auc"),
    (evaluation.confusion_matrix_report, "stand_in_confusion_matrix"),
    (evaluation.risk_distribution_report, "stand_in_risk_distribution"),
    (evaluation.band_default_rates_report, "stand_in_band_default_rates"),
    (evaluation.roc_curve_report, "stand_in_roc_curve"),
    (evaluation.classification_report, "stand_in_classification_report"),
    (evaluation.risk_bands, "stand_in_risk_bands"),
    (evaluation.band_examples_report, "stand_in_band_examples"),
])
def test_stand_in_score_reports_match_sql(spark, sf01, odd, job, sql):
    for folder in (sf01, odd):
        assert_same_rows(job(spark, folder), sql_text(sql), folder)


def test_band_examples_take_five_smallest_keys_per_band(spark, odd):
    got = evaluation.band_examples_report(spark, odd).collect()
    scored = evaluation.external_score(spark, odd).collect()
    for band in ("Low", "Medium", "High"):
        keys = sorted({r["SK_ID_CURR"] for r in scored if (
            "Low" if r["score"] < 0.3 else "Medium" if r["score"] < 0.7 else "High") == band})[:5]
        assert sorted(r["SK_ID_CURR"] for r in got if r["risk"] == band) == keys
