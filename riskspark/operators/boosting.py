"""Gradient-boosted trees for a 0/1 label, grown by Spark jobs over binned rows.

Feature values are cut into at most `max_bins` bins once. Each level of a tree
is one job: every task adds up gradients and hessians per node and bin of its
rows. The driver merges these sums while all tasks' together stay below
`MAX_MERGED_BYTES`, whatever the number of rows; larger ones are shuffled and
merged feature group by feature group, and only the best split of each node
reaches the driver. Only the smaller of two sibling nodes is counted; the
other's sums are those of their parent less its. A finished tree keeps its most
useful splits, at most `max_leaves` leaves.

Several models can grow in the same jobs from the same binned rows, each with
its own choice of rows and number of rounds: cross-validation folds, for
instance. Trees are added to what has been grown, so longer training never
starts anew.

Gradients and hessians are rounded to multiples of a power of two so fine that
all their sums are exact. A tree thus doesn't depend on the order of adding up.

Rows carry their scores under the trees of all but the last few rounds. Scores
are always derived from the binned rows and the trees, so a lost executor costs
a recomputation and changes nothing.
"""

from __future__ import annotations

import heapq
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.session import ship_package

# A node without a split has feature -1. Rows whose value is at most `threshold` (or whose bin is at most `bin`) go left.
NODE = np.dtype([("feature", "i4"), ("bin", "i4"), ("threshold", "f8"), ("left_child", "i4"), ("right_child", "i4"),
                 ("value", "f8"), ("gain", "f8"), ("n_rows", "i8")])

ROUNDS_BETWEEN_SCORES = 20
ROUNDS_BETWEEN_FRESH_SCORES = 200
ROWS_PER_BLOCK = 50_000
FEATURES_PER_GROUP = 10
MIN_HESSIAN = 1e-3
# A shuffle takes a small table's training longer than all else, so it is left to sums that are too many for the driver.
MAX_MERGED_BYTES = 128 * 2**20


@dataclass
class BoostedTrees:
    """Log-odds of label 1: `start` plus the value of the row's leaf in every tree."""

    start: float = 0.0
    trees: list[np.ndarray] = field(default_factory=list)

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        return add_values(np.zeros(len(x)), np.ascontiguousarray(x.T), self.trees, "threshold", np.arange(len(x))) + self.start

    def first(self, rounds: int) -> "BoostedTrees":
        return BoostedTrees(self.start, self.trees[:rounds])


def rows_by_node(columns: np.ndarray, tree: np.ndarray, cut: str, rows: np.ndarray) -> list[np.ndarray]:
    """Those of `rows` that reach each node; `columns` holds a feature's values per row and `cut` names the field to compare with."""
    found = [rows] * len(tree)
    for node, feature in enumerate(tree["feature"].tolist()):
        if feature >= 0:
            below = columns[feature].take(found[node]) <= tree[cut][node]
            found[tree["left_child"][node]], found[tree["right_child"][node]] = found[node][below], found[node][~below]
    return found


def add_values(total: np.ndarray, columns: np.ndarray, trees: list[np.ndarray], cut: str, rows: np.ndarray) -> np.ndarray:
    """Adds to `total`, for each of `rows`, the values of its leaves in `trees`."""
    for tree in trees:
        for feature, value, reached in zip(tree["feature"].tolist(), tree["value"].tolist(), rows_by_node(columns, tree, cut, rows)):
            if feature < 0:
                total[reached] += value
    return total


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(log_odds, -700, 700)))


# ---- binned rows ---------------------------------------------------------

def feature_groups(rows: DataFrame, n_features: int) -> DataFrame:
    """(group, part): each row's `x` in parts of `FEATURES_PER_GROUP` values."""
    parts = (F.slice("x", i + 1, FEATURES_PER_GROUP) for i in range(0, n_features, FEATURES_PER_GROUP))
    return rows.select(F.posexplode(F.array(*parts)).alias("group", "part"))


def bin_edges(rows: DataFrame, n_features: int, max_bins: int) -> list[np.ndarray]:
    """Per element of `x` the upper edges of its bins: values at equally spaced ranks, each once."""
    ranks = F.array(*(F.lit(i / max_bins) for i in range(1, max_bins)))
    # With a group per feature, Spark would sort every value of the table by its feature before ranking it.
    values = [F.get("part", F.lit(i)) for i in range(FEATURES_PER_GROUP)]
    found = feature_groups(rows, n_features).groupBy("group").agg(*(
        F.percentile_approx(F.when(~F.isnan(v), v), ranks, 10 * max_bins).alias(f"edges{i}") for i, v in enumerate(values))).collect()
    edges = {r["group"] * FEATURES_PER_GROUP + i: np.unique(e) for r in found for i, e in enumerate(r[1:]) if e}
    return [edges.get(i, np.zeros(0)) for i in range(n_features)]


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """An Arrow list column whose lists all hold `width` values as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def _binned(edges: list[np.ndarray], n_models: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        x = matrix(batch.column("x"), len(edges))
        codes = np.stack([np.searchsorted(e, x[:, i]).astype(np.uint8) for i, e in enumerate(edges)])
        packed = [codes, batch.column("label").to_numpy().astype(np.float64), matrix(batch.column("weights"), n_models).astype(np.float64)]
        yield pa.RecordBatch.from_arrays([pa.array([a.tobytes()], pa.binary()) for a in packed], names=["codes", "labels", "weights"])


def _blocks(n_features: int, starts: list[float], part: int, packed: Iterator) -> Iterator[tuple]:
    """(place, codes per feature, labels, weights, scores) of many rows each; the place seeds the sampling of its rows."""
    place, waiting, n_rows = 0, [], 0
    for r in chain(packed, [None]):
        if r is not None:
            labels = np.frombuffer(r["labels"])
            waiting.append((np.frombuffer(r["codes"], np.uint8).reshape(n_features, -1), labels,
                            np.frombuffer(r["weights"]).reshape(-1, len(starts))))
            n_rows += len(labels)
        if waiting and (r is None or n_rows >= ROWS_PER_BLOCK):
            codes, labels, weights = zip(*waiting)
            yield (part, place), np.concatenate(codes, axis=1), np.concatenate(labels), np.concatenate(weights), np.tile(starts, (n_rows, 1))
            place, waiting, n_rows = place + 1, [], 0


def _with_scores(trees: list[list[np.ndarray]], block: tuple) -> tuple:
    """The block with the values of more `trees` per model added to its scores."""
    place, codes, labels, weights, scores = block
    rows = np.arange(len(labels))
    added = [add_values(scores[:, m].copy(), codes, more, "bin", rows) for m, more in enumerate(trees)]
    return place, codes, labels, weights, np.stack(added, axis=1)


# ---- one level of the trees ----------------------------------------------

@dataclass
class Growing:
    """A model's next tree: what the tasks need to count the rows of some of its nodes."""

    training: str
    model: int
    recent: list[np.ndarray]  # trees since the rows' scores
    seed: tuple[int, int]
    features: np.ndarray  # those that may split it
    tree: np.ndarray | None = None
    counted: list[int] = field(default_factory=list)


# Scores that this Python process worked out last, by (training, model, place): how many trees they hold, and the scores.
_latest_scores: dict[tuple, tuple[int, np.ndarray]] = {}


def _scores(g: Growing, place: tuple[int, int], codes: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """The block's scores under all trees of a model.

    Every level of a tree asks for them. A process that has seen the block before adds only the trees grown since; any other
    adds all recent ones to the scores that came with the block, with the same result.
    """
    if _latest_scores and next(iter(_latest_scores))[0] != g.training:
        _latest_scores.clear()
    n_trees = g.seed[1]
    known, found = _latest_scores.get((g.training, g.model, place), (0, None))
    missing = n_trees - known
    if found is None or missing > len(g.recent):
        found, missing = scores[:, g.model], len(g.recent)
    if missing or found.base is not None:
        found = add_values(found.copy(), codes, g.recent[len(g.recent) - missing:], "bin", np.arange(len(found)))
        _latest_scores[g.training, g.model, place] = n_trees, found
    return found


def _level_sums(depth: int, growing: list[Growing], starts: np.ndarray, groups: list[tuple[int, int]], row_fraction: float, unit: float,
                blocks: Iterator[tuple]) -> Iterator[tuple]:
    """(group, (depth, sums)): gradients, hessians and rows per counted node and bin of the group's features."""
    sums = np.zeros((3, sum(len(g.counted) for g in growing), int(starts[-1])))
    for place, codes, labels, weights, scores in blocks:
        end = 0
        for g in growing:
            begin, end = end, end + len(g.counted)
            sampled = np.random.default_rng((*g.seed, *place)).random(len(labels)) < row_fraction
            by_node = rows_by_node(codes, g.tree, "bin", np.flatnonzero(sampled & (weights[:, g.model] > 0)))
            by_node = [by_node[node] for node in g.counted]
            rows = np.concatenate(by_node) if by_node else np.zeros(0, np.int64)
            if not len(rows):
                continue
            slot = np.repeat(np.arange(len(by_node)), [len(r) for r in by_node])
            w, score = weights[rows, g.model], _scores(g, place, codes, scores)[rows]
            p = sigmoid(score)
            gradient, hessian = (np.rint(v / unit) * unit for v in (w * (p - labels[rows]), w * p * (1 - p)))
            # The first feature of a group also gives the sums of whole nodes.
            for f in np.union1d(g.features, [first for first, _ in groups]).tolist():
                size = int(starts[f + 1] - starts[f])
                cells = codes[f].take(rows).astype(np.intp)
                if len(by_node) > 1:
                    cells += slot * size
                for i, values in enumerate((gradient, hessian, None)):
                    sums[i, begin:end, starts[f]:starts[f + 1]] += np.bincount(cells, values, len(by_node) * size).reshape(-1, size)
    for i, (first, last) in enumerate(groups):
        yield i, (depth, sums[:, :, starts[first]:starts[last]])


def _merged(depth: int, parents: list[int], sides: list[int], found: Iterator[tuple]) -> Iterator[tuple]:
    """(group, (depth, sums)) of all open nodes, from the tasks' sums of one child of each parent and those of the level above."""
    totals = {}
    for group, (level, sums) in found:
        totals[level] = totals[level] + sums if level in totals else sums
    counted = totals[depth]
    if parents:
        both = np.empty((3, len(parents), 2, counted.shape[2]))
        pair, side = np.arange(len(parents)), np.array(sides)
        both[:, pair, side], both[:, pair, 1 - side] = counted, totals[depth - 1][:, parents] - counted
        counted = both.reshape(3, -1, counted.shape[2])
    yield group, (depth, counted)


def _best_splits(starts: np.ndarray, groups: list[tuple[int, int]], allowed: np.ndarray, min_rows: int, found: tuple) -> np.ndarray:
    """Per open node: gain, feature, bin, the sums of the left side and those of the node, for the best split in a group."""
    g, (_, sums) = found
    first, last = groups[g]
    begin = starts[first:last] - starts[first]
    sizes = np.diff(starts[first:last + 1])
    # Sums start anew at every feature: over all of a group's features they would grow too large to be exact.
    steps = sums.copy()
    steps[:, :, begin[1:]] -= np.add.reduceat(sums, begin, axis=2)[:, :, :-1]
    left = np.cumsum(steps, axis=2)
    whole = left[:, :, sizes[0] - 1][:, :, None]
    right = whole - left
    fits = (np.minimum(left[2], right[2]) >= max(min_rows, 1)) & (np.minimum(left[1], right[1]) >= MIN_HESSIAN)
    fits &= np.repeat(allowed[:, first:last], sizes, axis=1)
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = left[0] ** 2 / left[1] + right[0] ** 2 / right[1] - whole[0] ** 2 / whole[1]
    gain = np.where(fits, gain, -np.inf)
    at = gain.argmax(axis=1)
    nodes = np.arange(len(at))
    feature = np.searchsorted(begin, at, side="right") - 1
    return np.column_stack([gain[nodes, at], feature + first, at - begin[feature], left[:, nodes, at].T, whole[:, :, 0].T])


def most_useful(tree: np.ndarray, max_leaves: int) -> np.ndarray:
    """The tree grown best split first until it has `max_leaves` leaves, its nodes numbered from the root."""
    split, waiting = set(), [(-tree["gain"][0], 0)] if tree["feature"][0] >= 0 else []
    while waiting and len(split) < max_leaves - 1:
        _, node = heapq.heappop(waiting)
        split.add(node)
        for child in (tree["left_child"][node], tree["right_child"][node]):
            if tree["feature"][child] >= 0:
                heapq.heappush(waiting, (-tree["gain"][child], int(child)))
    kept = sorted({0, *(int(tree[side][n]) for n in split for side in ("left_child", "right_child"))})
    number = {node: i for i, node in enumerate(kept)}
    out = tree[kept]
    for i, node in enumerate(kept):
        if node in split:
            out["left_child"][i], out["right_child"][i] = number[tree["left_child"][node]], number[tree["right_child"][node]]
        else:
            out["feature"][i], out["gain"][i], out["left_child"][i], out["right_child"][i] = -1, 0, -1, -1
    return out


def _leaf(gradient: float, hessian: float, n_rows: float, rate: float) -> tuple:
    return -1, 0, 0.0, -1, -1, -rate * gradient / hessian if hessian > 0 else 0.0, 0.0, int(n_rows)


# ---- boosting ------------------------------------------------------------

def boost(rows: DataFrame, n_features: int, starts: list[float], config,
          rounds: Callable[[list[BoostedTrees]], list[int]] | None = None) -> list[BoostedTrees]:
    """Grow one model per entry of `starts`, its log-odds before the first tree, for `config.n_rounds` rounds.

    `rows` holds label, x (array of `n_features` doubles) and weights (one per model; rows of weight 0 take no part).
    `rounds(models)` may set fewer rounds for each model; it is asked again once all have done theirs, until none has more to do.
    """
    if not 2 <= config.max_bins <= 256:
        raise ValueError("max_bins must lie between 2 and 256")
    ship_package(rows.sparkSession)
    edges = bin_edges(rows, n_features, config.max_bins)
    offsets = np.concatenate([[0], np.cumsum([len(e) + 1 for e in edges])]).astype(np.int64)
    packed = rows.select("x", "label", "weights").mapInArrow(partial(_binned, edges, len(starts)), "codes binary, labels binary, weights binary")
    binned = packed.rdd.mapPartitionsWithIndex(partial(_blocks, n_features, starts)).persist(StorageLevel.MEMORY_AND_DISK)
    training = uuid.uuid4().hex
    models, scored, in_scores = [BoostedTrees(s) for s in starts], binned, [0] * len(starts)
    try:
        # No sum of gradients exceeds the sum of weights, and doubles hold whole numbers up to 2 ** 53.
        unit = 2.0 ** (np.ceil(np.log2(max(binned.map(lambda block: float(block[3].sum(axis=0).max())).sum(), 1.0))) - 52)
        goals = [0] * len(starts)
        while True:
            done = [len(m.trees) for m in models]
            if all(d >= goal for d, goal in zip(done, goals)):
                goals = [min(r, config.n_rounds) for r in (rounds(models) if rounds else [config.n_rounds] * len(starts))]
                if all(d >= goal for d, goal in zip(done, goals)):
                    return models
            if max(d - s for d, s in zip(done, in_scores)) >= ROUNDS_BETWEEN_SCORES:
                # Starting from the binned rows now and then keeps the chain of steps behind the scores short.
                fresh = sum(done) // ROUNDS_BETWEEN_FRESH_SCORES > sum(in_scores) // ROUNDS_BETWEEN_FRESH_SCORES
                more = [m.trees[0 if fresh else s:] for m, s in zip(models, in_scores)]
                older, scored, in_scores = scored, (binned if fresh else scored).map(partial(_with_scores, more)).persist(StorageLevel.MEMORY_AND_DISK), done
                scored.count()
                if older is not binned:
                    older.unpersist()
            growing = _next_trees(training, models, goals, in_scores, n_features, config)
            for g, tree in zip(growing, _grow_trees(scored, growing, edges, offsets, unit, config)):
                models[g.model].trees.append(tree)
    finally:
        binned.unpersist()
        scored.unpersist()


def _next_trees(training: str, models: list[BoostedTrees], goals: list[int], in_scores: list[int], n_features: int, config) -> list[Growing]:
    """The trees to grow next: one for each model that has rounds to do, with the features chosen for it."""
    n_chosen = max(1, round(config.feature_fraction * n_features))
    growing = []
    for m, model in enumerate(models):
        done = len(model.trees)
        if done < goals[m]:
            choice = np.random.default_rng((config.seed, done))
            chosen = [choice.permutation(n_features)[:n_chosen] for _ in range(m + 1)][m]
            growing.append(Growing(training, m, model.trees[in_scores[m]:], (config.seed, done), np.sort(chosen)))
    return growing


def _feature_groups(n_features: int, tasks: int, n_bins: int, n_trees: int, max_depth: int) -> list[tuple[int, int]]:
    """The features whose sums are merged together: all of them if the driver can merge the sums of a level, else one group per task."""
    counted = n_trees * 2 ** max(max_depth - 2, 0)
    mergers = 1 if tasks * counted * n_bins * 3 * 8 <= MAX_MERGED_BYTES else min(tasks, n_features)
    bounds = np.linspace(0, n_features, mergers + 1).astype(int)
    return [(int(a), int(b)) for a, b in zip(bounds, bounds[1:])]


def _grow_trees(scored: RDD, growing: list[Growing], edges: list[np.ndarray], offsets: np.ndarray, unit: float, config) -> list[np.ndarray]:
    """The next tree of every growing model."""
    groups = _feature_groups(len(edges), scored.getNumPartitions(), int(offsets[-1]), len(growing), config.max_depth)
    allowed = np.zeros((len(growing), len(edges)), bool)
    for t, g in enumerate(growing):
        allowed[t, g.features] = True
    nodes = [[_leaf(0, 0, 0, config.learning_rate)] for _ in growing]
    open_nodes, counted = [(t, 0) for t in range(len(growing))], [(t, 0) for t in range(len(growing))]
    parents, sides, above, levels = [], [], None, []
    for depth in range(1, config.max_depth + 1):
        level = [replace(g, tree=np.array(nodes[t], NODE), counted=[node for of, node in counted if of == t]) for t, g in enumerate(growing)]
        sums = scored.mapPartitions(partial(_level_sums, depth, level, offsets, groups, config.bagging_fraction, unit))
        best_splits = partial(_best_splits, offsets, groups, allowed[[t for t, _ in open_nodes]], config.min_rows_per_leaf)
        if len(groups) == 1:
            above = list(_merged(depth, parents, sides, chain(sums.collect(), above or ())))
            per_group = np.stack([best_splits(found) for found in above])
        else:
            # Both sides are partitioned by group, so the sums of the level above stay where they are.
            sums = sums.partitionBy(len(groups))
            above = (sums if above is None else sums.union(above)).mapPartitions(partial(_merged, depth, parents, sides), True)
            if depth < config.max_depth:
                levels.append(above.persist(StorageLevel.MEMORY_AND_DISK))
            per_group = np.stack(above.map(best_splits).collect())
        # Of equal gains that of the first feature counts, whatever order the groups arrive in.
        order = np.lexsort((per_group[:, :, 1], -per_group[:, :, 0]), axis=0)[0]
        still_open, counted, parents, sides = [], [], [], []
        for i, (t, node) in enumerate(open_nodes):
            gain, feature, cut, *sums_of = per_group[order[i], i]
            left, whole = np.array(sums_of[:3]), np.array(sums_of[3:])
            if node == 0:
                nodes[t][0] = _leaf(*whole, config.learning_rate)
            if not gain > 1e-12:
                continue
            feature, cut, at = int(feature), int(cut), len(nodes[t])
            value, n_rows = nodes[t][node][5], nodes[t][node][7]
            nodes[t][node] = (feature, cut, float(edges[feature][cut]), at, at + 1, value, gain, n_rows)
            nodes[t] += [_leaf(*left, config.learning_rate), _leaf(*(whole - left), config.learning_rate)]
            still_open += [(t, at), (t, at + 1)]
            parents.append(i)
            sides.append(int(2 * left[2] > whole[2]))
            counted.append((t, at + sides[-1]))
        open_nodes = still_open
        if not open_nodes:
            break
    for sums in levels:
        sums.unpersist()
    return [most_useful(np.array(n, NODE), config.max_leaves) for n in nodes]


# ---- scores after each round ---------------------------------------------

def _by_round(models: list[BoostedTrees], n_features: int, first: list[int], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        x, model = matrix(batch.column("x"), n_features), batch.column("model").to_numpy()
        for m in np.unique(model):
            mine = np.flatnonzero(model == m)
            if len(models[m].trees) == first[m]:
                continue
            labels, score = batch.column("label").take(pa.array(mine)), models[m].first(first[m]).log_odds(x[mine])
            columns_of, rows = np.ascontiguousarray(x[mine].T), np.arange(len(mine))
            for i, tree in enumerate(models[m].trees[first[m]:], first[m] + 1):
                score = add_values(score, columns_of, [tree], "threshold", rows)
                columns = [pa.array(np.full(len(mine), m, np.int32)), pa.array(np.full(len(mine), i, np.int32)), labels, pa.array(sigmoid(score))]
                yield pa.RecordBatch.from_arrays(columns, names=["model", "round", "label", "probability"])


def _probabilities(rows: DataFrame, models: list[BoostedTrees], n_features: int, first: list[int]) -> DataFrame:
    ship_package(rows.sparkSession)
    return rows.select(F.col("model").cast("int"), F.col("label").cast("double"), "x").mapInArrow(
        partial(_by_round, models, n_features, first), "model int, round int, label double, probability double")


def round_probabilities(rows: DataFrame, models: list[BoostedTrees], n_features: int, first: list[int] | None = None) -> DataFrame:
    """(model, round, label, probability) after each round beyond the `first` of a model, for rows of (model, label, x)."""
    return _probabilities(rows, models, n_features, first or [0] * len(models))


def final_probabilities(rows: DataFrame, models: list[BoostedTrees], n_features: int) -> DataFrame:
    """(model, round, label, probability) after the last round of each row's model, for rows of (model, label, x)."""
    return _probabilities(rows, models, n_features, [len(m.trees) - 1 for m in models])


def _packed(rounds: Callable, parts: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(model, round, part, positives, negatives): the probabilities of each label that lie in a part of the range from 0 to 1."""
    for batch in rounds(batches):
        label, score = batch.column("label").to_numpy(zero_copy_only=False), batch.column("probability").to_numpy()
        part = np.minimum((score * parts).astype(np.int32), parts - 1)
        found = np.unique(part)
        packed = [pa.array([score[(part == p) & (label == k)].tobytes() for p in found], pa.binary()) for k in (1, 0)]
        yield pa.RecordBatch.from_arrays([batch.column(c).slice(0, len(found)) for c in ("model", "round")] + [pa.array(found), *packed],
                                         names=["model", "round", "part", "positives", "negatives"])


def _ranked(part: pa.Table) -> pa.Table:
    """How many positives and negatives a part holds, and how many of its pairs are in the right order; ties count half."""
    positives, negatives = (np.concatenate([np.frombuffer(b.as_buffer()) for b in part.column(c)]) for c in ("positives", "negatives"))
    negatives.sort()
    pairs = sum(int(np.searchsorted(negatives, positives, side).sum()) for side in ("left", "right")) / 2
    return part.select(["model", "round", "part"]).slice(0, 1).append_column("positives", pa.array([len(positives)])).append_column(
        "negatives", pa.array([len(negatives)])).append_column("pairs", pa.array([pairs]))


def round_aucs(rows: DataFrame, models: list[BoostedTrees], n_features: int, first: list[int], parts: int = 1) -> dict[tuple[int, int], float]:
    """The exact AUC by (model, round) after each round beyond the `first` of a model, for rows of (model, label, x).

    Rounds without both labels are left out. A task ranks the rows of one round whose probabilities lie in one of `parts` equal ranges.
    """
    ship_package(rows.sparkSession)
    rounds = partial(_by_round, models, n_features, first)
    ranked = rows.select(F.col("model").cast("int"), F.col("label").cast("double"), "x").mapInArrow(
        partial(_packed, rounds, parts), "model int, round int, part int, positives binary, negatives binary").groupBy(
        "model", "round", "part").applyInArrow(_ranked, "model int, round int, part int, positives long, negatives long, pairs double")
    sums: dict[tuple[int, int], tuple] = {}
    for model, r, _, positives, negatives, pairs in sorted(ranked.collect()):
        p, n, right = sums.get((model, r), (0, 0, 0.0))
        sums[model, r] = p + positives, n + negatives, right + pairs + positives * n
    return {at: right / (float(p) * n) for at, (p, n, right) in sums.items() if p and n}
