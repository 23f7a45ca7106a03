import numpy as np
import pytest
from pyspark.sql import functions as F

from riskspark.operators import boosting
from riskspark.operators.boosting import NODE, BoostedTrees, boost, most_useful
from riskspark.operators.early_stopping import last_round
from riskspark.operators.model import ModelConfig, train_together, training_partitions
from riskspark.plans.modelling import cross_validate_rows


def test_stopping_round_waits_for_patience_after_the_best():
    aucs = [(1, 0.6), (2, 0.7), (3, 0.7), (4, 0.65), (5, 0.69), (6, 0.68)]
    assert last_round(aucs, 3) == (2, 5)
    assert last_round(aucs, 10) == (2, 6)


def test_first_round_reaching_the_best_is_kept():
    assert last_round([(1, 0.5), (2, 0.8), (3, 0.8), (4, 0.8)], 2) == (2, 4)


def test_rounds_without_an_auc_are_all_done():
    assert last_round([(1, None), (2, None), (3, None)], 1) == (3, 3)


def noisy_rows(n=600, width=4):
    """Made-up rows whose label follows the first two of their values."""
    rng = np.random.default_rng(5)
    x = rng.integers(0, 30, (n, width)).astype(float)
    y = (x[:, 0] + (x[:, 1] > 12) * 10 + rng.normal(0, 6, n) > 20).astype(float)
    return x, y


def brute_force_tree(x, y, score, rate, depth, min_rows):
    """Leaf value of every row, trying every split of every value of every feature."""
    p = 1 / (1 + np.exp(-score))
    g, h, out = p - y, p * (1 - p), np.zeros(len(y))

    def grow(rows, level):
        best = (1e-12, None)
        for f in range(x.shape[1]) if level < depth else ():
            for cut in np.unique(x[rows, f])[:-1]:
                left = rows[x[rows, f] <= cut]
                right = rows[x[rows, f] > cut]
                if min(len(left), len(right)) >= min_rows:
                    gain = sum(g[s].sum() ** 2 / h[s].sum() * sign for s, sign in ((left, 1), (right, 1), (rows, -1)))
                    if gain > best[0] + 1e-9:
                        best = gain, (left, right)
        if best[1] is None:
            out[rows] = -rate * g[rows].sum() / h[rows].sum()
        else:
            for side in best[1]:
                grow(side, level + 1)

    grow(np.arange(len(y)), 0)
    return out


@pytest.mark.parametrize("partitions", [1, 3])
def test_trees_equal_those_of_a_search_over_all_splits(spark, partitions):
    x, y = noisy_rows()
    config = ModelConfig(n_rounds=3, learning_rate=0.3, max_depth=3, feature_fraction=1.0, bagging_fraction=1.0)
    rows = spark.createDataFrame([(float(b), a.tolist(), [1.0]) for a, b in zip(x, y)], "label double, x array<double>, weights array<double>")
    model, = boost(rows.repartition(partitions), x.shape[1], [0.0], config)
    score = np.zeros(len(y))
    for done in range(3):
        score = score + brute_force_tree(x, y, score, 0.3, 3, 20)
        assert model.first(done + 1).log_odds(x) == pytest.approx(score, abs=1e-9)


def test_bin_edges_repeat_a_row_once_per_ten_features(spark):
    x = np.random.default_rng(3).integers(0, 40, (100, 23)).astype(float)
    x[::3, 4], x[:, 21] = np.nan, np.nan
    rows = spark.createDataFrame([(a.tolist(),) for a in x], "x array<double>").repartition(2)
    assert boosting.feature_groups(rows, 23).count() == 3 * 100
    for values, edges in zip(x.T, boosting.bin_edges(rows, 23, 16), strict=True):
        known = values[~np.isnan(values)]
        expected = np.unique(np.quantile(known, np.arange(1, 16) / 16, method="inverted_cdf")) if len(known) else []
        assert edges.tolist() == list(expected)


def test_the_least_useful_split_goes_when_leaves_are_too_many():
    leaf = (-1, 0, 0.0, -1, -1)
    tree = np.array([(0, 0, 5.0, 1, 2, 0.0, 9.0, 10), (1, 0, 1.0, 3, 4, 0.1, 2.0, 6), (1, 0, 2.0, 5, 6, 0.2, 3.0, 4),
                     (*leaf, 1.0, 0.0, 3), (*leaf, 2.0, 0.0, 3), (*leaf, 3.0, 0.0, 2), (*leaf, 4.0, 0.0, 2)], NODE)
    kept = BoostedTrees(0.0, [most_useful(tree, 3)])
    assert len(kept.trees[0]) == 5
    assert kept.log_odds(np.array([[0.0, 0.0], [9.0, 0.0], [9.0, 9.0]])).tolist() == [0.1, 3.0, 4.0]


def applicants(spark):
    x, y = noisy_rows()
    rows = [(i, int(b), *a.tolist()) for i, (a, b) in enumerate(zip(x, y))]
    return spark.createDataFrame(rows, "SK_ID_CURR long, TARGET int, a double, b double, c double, d double")


def test_models_grown_together_equal_those_grown_alone(spark):
    rows, config = applicants(spark), ModelConfig(n_rounds=4, feature_fraction=1.0)
    uses = [F.col("SK_ID_CURR") % 3 != k for k in range(2)]
    together = train_together(rows, uses, config)
    for use, fit in zip(uses, together):
        alone, = train_together(rows, [use], config)
        assert all((a == b).all() for a, b in zip(fit.model.trees.trees, alone.model.trees.trees, strict=True))


def test_training_ends_after_the_last_useful_round(spark):
    watches = F.col("SK_ID_CURR") % 4 == 0
    fit, = train_together(applicants(spark), [~watches], ModelConfig(n_rounds=120), {0: watches}, patience=5)
    assert len(fit.model.trees.trees) < 120 and fit.last == fit.best + 5 == len(fit.aucs)
    assert dict(fit.aucs)[fit.best] == max(auc for _, auc in fit.aucs) > 0.8


def test_every_fold_is_scored_by_a_model_of_the_others(spark):
    rows = applicants(spark)
    rows = rows.union(rows.limit(7))
    found = cross_validate_rows(rows, ModelConfig(n_rounds=6), 3).toPandas()
    assert found.fold.tolist() == [0, 1, 2] and found.test_rows.sum() == 607 and (found.train_rows + found.test_rows == 607).all()
    assert found.auc.between(0.8, 1).all()


def test_more_rows_take_no_more_partitions_once_every_core_has_one():
    assert [training_partitions(n, 12) for n in (1, 70_000, 700_000, 4_200_000)] == [1, 7, 12, 12]
    assert training_partitions(30_000_000, 12) == 30


def test_a_large_default_parallelism_does_not_multiply_the_sums_to_merge():
    assert [training_partitions(n, 200) for n in (1, 70_000, 700_000, 4_200_000)] == [1, 7, 12, 12]
    assert training_partitions(30_000_000, 200) == 75


def test_a_model_without_watching_rows_gets_the_rounds_best_for_its_leader(spark):
    watches = F.col("SK_ID_CURR") % 4 == 0
    leader, follower = train_together(applicants(spark), [~watches, F.lit(True)], ModelConfig(n_rounds=60), {0: watches}, patience=5, followers={1: 0})
    assert len(leader.model.trees.trees) == leader.best + 5
    assert len(follower.model.trees.trees) == leader.best


def test_sums_merged_by_the_driver_or_by_tasks_give_the_same_trees(spark, monkeypatch):
    rows, config = applicants(spark), ModelConfig(n_rounds=3, max_depth=4)
    monkeypatch.setattr("riskspark.operators.model.MIN_ROWS_PER_TRAINING_PARTITION", 200)
    grown = []
    for limit in (boosting.MAX_MERGED_BYTES, 0):
        monkeypatch.setattr(boosting, "MAX_MERGED_BYTES", limit)
        grown.append(train_together(rows, [F.lit(True)], config)[0].model.trees.trees)
    assert all((a == b).all() for a, b in zip(*grown, strict=True))


def test_small_tables_grow_trees_without_a_shuffle():
    assert boosting._feature_groups(155, 12, 12_000, 1, 5) == [(0, 155)]
    assert len(boosting._feature_groups(155, 1_000, 12_000, 1, 5)) == 155


def test_a_block_adds_each_tree_to_its_scores_once(monkeypatch):
    leaf, added = (-1, 0, 0.0, -1, -1), []
    trees = [np.array([(0, 3, 3.0, 1, 2, 0.0, 1.0, 8), (*leaf, -v, 0.0, 4), (*leaf, v, 0.0, 4)], NODE) for v in (0.5, 0.25, 0.1)]
    codes, scores, real = np.arange(8, dtype=np.uint8)[None], np.ones((8, 1)), boosting.add_values
    monkeypatch.setattr(boosting, "add_values", lambda total, columns, more, *a: added.append(len(more)) or real(total, columns, more, *a))
    for done in (0, 2, 2, 3, 3):
        growing = boosting.Growing("training", 0, trees[:done], (42, done), np.array([0]))
        expected = real(scores[:, 0].copy(), codes, trees[:done], "bin", np.arange(8))
        assert boosting._scores(growing, (0, 0), codes, scores).tolist() == expected.tolist()
    assert sum(added) == 3
    other = boosting.Growing("another training", 0, trees[1:2], (42, 2), np.array([0]))
    assert boosting._scores(other, (0, 0), codes, scores).tolist() == [0.75] * 4 + [1.25] * 4
