"""Boosting that ends once more rounds stop helping applicants kept out of the fit."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from riskspark.operators.boosting import BoostedTrees, round_aucs

PATIENCE = 100
ROWS_RANKED_TOGETHER = 1_000_000


def last_round(aucs: list[tuple[int, float | None]], patience: int = PATIENCE) -> tuple[int, int]:
    """(best round, last round): fitting stops once `patience` rounds pass without a strict AUC gain.

    Without any AUC, as when the watched rows have one class, all rounds are done and the last is the best.
    """
    best_round, best = 0, None
    for r, auc in aucs:
        if auc is not None and (best is None or auc > best):
            best_round, best = r, auc
        if best is not None and r - best_round >= patience:
            return best_round, r
    last = aucs[-1][0] if aucs else 0
    return best_round or last, last


@dataclass
class Watch:
    """AUC after every round of the watched models; `rows` holds (model, label, x) of the rows that watch.

    Called with the models grown so far, it gives the rounds each should have before it is asked again. A watched
    model can't end sooner than `patience` rounds after its best one. A follower gets as many rounds as were best for
    its leader, a watched model; those best so far are grown beside the leader's next ones.
    """

    rows: DataFrame
    n_features: int
    watched: list[int]
    followers: dict[int, int]
    patience: int = PATIENCE
    aucs: dict[int, list[tuple[int, float | None]]] = field(default_factory=dict)
    n_rounds: int = 1000
    n_rows: int = 0

    def __call__(self, models: list[BoostedTrees]) -> list[int]:
        seen = [len(self.aucs.get(m, ())) if m in self.watched else len(model.trees) for m, model in enumerate(models)]
        if any(len(model.trees) > s for model, s in zip(models, seen)):
            self.n_rows = self.n_rows or self.rows.count()
            found = round_aucs(self.rows, models, self.n_features, seen, 1 + self.n_rows // ROWS_RANKED_TOGETHER)
            for m in self.watched:
                self.aucs.setdefault(m, []).extend((r, found.get((m, r))) for r in range(seen[m] + 1, len(models[m].trees) + 1))
        goals = [self.n_rounds] * len(models)
        for m in self.watched:
            goals[m] = min(max(self.rounds(m)[0], 1) + self.patience, self.n_rounds)
        for m, leader in self.followers.items():
            goals[m] = self.rounds(leader)[0]
        return goals

    def rounds(self, model: int) -> tuple[int, int]:
        """(best round, last round) of a watched model."""
        return last_round(self.aucs.get(model, []), self.patience)
