import pytest

from riskspark.operators.calibration import calibrate, fit_blocks


def test_calibrated_rates_never_fall_and_keep_the_share_of_defaults(spark):
    held_out = spark.createDataFrame([(0, 0.1), (1, 0.2), (0, 0.3), (0, 0.4), (1, 0.6), (1, 0.6), (0, 0.6), (1, 0.9)], "label int, probability double")
    blocks = fit_blocks(held_out)
    assert sorted(tuple(r)[1:] for r in blocks.collect()) == [(0.1, 1, 0), (0.2, 3, 1), (0.6, 3, 2), (0.9, 1, 1)]
    new = spark.createDataFrame([(0.05,), (0.2,), (0.59,), (0.7,), (1.0,)], "probability double")
    assert [r["default_rate"] for r in calibrate(new, blocks).orderBy("probability").collect()] == [0.0, 1 / 3, 1 / 3, 2 / 3, 1.0]
