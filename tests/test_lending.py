import math

import pytest

from riskspark.operators.repayment import settle_loans, status_transitions
from riskspark.operators.screening import information_values

PAYMENTS = ("SK_ID_PREV long, SK_ID_CURR long, NUM_INSTALMENT_VERSION double, NUM_INSTALMENT_NUMBER long, DAYS_INSTALMENT double, "
            "DAYS_ENTRY_PAYMENT double, AMT_INSTALMENT double, AMT_PAYMENT double")


def test_overpaying_one_instalment_settles_no_other(spark):
    nan = float("nan")
    rows = [(1, 9, 1.0, 1, -60.0, -60.0, 100.0, 60.0), (1, 9, 1.0, 1, -60.0, -50.0, 100.0, 40.0),  # paid in two parts
            (1, 9, 1.0, 2, -30.0, -30.0, 100.0, 500.0), (1, 9, 1.0, 2, -30.0, -30.0, 100.0, 500.0),  # overpaid, delivered twice
            (1, 9, 1.0, 3, -20.0, -19.0, 100.0, 30.0), (1, 9, 1.0, 4, -10.0, None, 100.0, nan),
            (2, 9, None, 1, None, None, nan, None)]
    found = {r["SK_ID_PREV"]: tuple(r)[1:] for r in settle_loans(spark.createDataFrame(rows, PAYMENTS)).collect()}
    assert found == {1: (4, 2, 1, 1, 400.0, 630.0, 170.0, -20.0), 2: (1, 1, 0, 0, 0.0, 0.0, 0.0, None)}


def test_transitions_leave_gaps_open(spark):
    rows = [(1, -4, "0"), (1, -3, "1"), (1, -3, "1"), (1, -1, "C"), (1, 0, None), (2, -3, "0"), (2, -2, "0"), (2, None, "5")]
    found = status_transitions(spark.createDataFrame(rows, "SK_ID_BUREAU long, MONTHS_BALANCE long, STATUS string"))
    assert {tuple(r) for r in found.collect()} == {("0", "1", 1, 0.5), ("0", "0", 1, 0.5), ("C", "X", 1, 1.0)}


def test_information_values_by_hand(spark):
    # 20 made-up applicants: `x` has ten bins of two rows, `tied` three values, `same` one.
    rows = [(i, int(i % 4 == 0), float(i), float(min(i, 2)), 7, "ab"[i < 10]) for i in range(20)]
    frame = spark.createDataFrame(rows, "SK_ID_CURR long, TARGET int, x double, tied double, same long, text string")
    found = {r["feature"]: (r["bins"], r["information_value"]) for r in information_values(frame.union(frame.limit(5))).collect()}

    def value(bin_of):
        bins = {}
        for row in rows:
            bins.setdefault(bin_of(row), [0.5, 0.5])[row[1]] += 1
        good, bad = (sum(b[k] for b in bins.values()) for k in (0, 1))
        return len(bins), sum((g / good - d / bad) * math.log((g / good) / (d / bad)) for g, d in bins.values())

    expected = {"x": value(lambda r: r[0] // 2), "tied": value(lambda r: [0, 0, 1][int(r[3])]), "same": (1, 0.0), "text": value(lambda r: r[5])}
    assert found.keys() == expected.keys()
    for name, (bins, information) in expected.items():
        assert found[name][0] == bins and math.isclose(found[name][1], information, abs_tol=1e-12)
