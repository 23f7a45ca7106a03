"""Exact and approximate column medians without gathering a column in one task.

`F.median` keeps every distinct value of a column in a single final task,
which does not survive a very large table. `exact_medians` instead narrows
in on the middle rank:

1. one aggregate gives each column's count and an approximate bracket around
   the middle (`percentile_approx`, rank error 1/ACCURACY); a column with
   at most `gather_limit` values skips to step 4 over its whole range;
2. one aggregate counts the values below and inside each bracket exactly;
3. while a bracket still holds more than `gather_limit` values, one pass
   histograms the bracketed values into equal-width buckets (count, min and
   max per bucket) and the bracket shrinks to the bucket holding the rank;
4. the few values left in each bracket are sorted per column and the rank
   is picked.

Every pass is a plain aggregation with map-side partial aggregation, so a
pass shuffles at most (columns x buckets) rows per task. The median of an
even count is the mean of the two middle values.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACCURACY = 10_000
BUCKETS = 1024
GATHER_LIMIT = 100_000


@dataclass
class _Target:
    column: str
    rank: int  # 1-based rank of the wanted value among non-missing values
    lo: float = 0.0
    hi: float = 0.0
    below: int = 0
    inside: int = 0
    value: float | None = None


def approx_medians(df: DataFrame, values: dict[str, Column], accuracy: int = ACCURACY) -> dict[str, float | None]:
    """Median of each column within rank error n / accuracy, in one aggregate."""
    if not values:
        return {}
    row = df.agg(*[F.percentile_approx(v, 0.5, accuracy).alias(name) for name, v in values.items()]).first()
    return {name: (None if row[name] is None else float(row[name])) for name in values}


def exact_medians(
    df: DataFrame,
    values: dict[str, Column],
    gather_limit: int = GATHER_LIMIT,
    buckets: int = BUCKETS,
) -> dict[str, float | None]:
    """Exact median of each column expression (NULL values ignored); None when a column has no value."""
    if not values:
        return {}
    names = list(values)
    src = df.select([values[n].cast("double").alias(f"v{i}") for i, n in enumerate(names)])
    vcol = {n: f"v{i}" for i, n in enumerate(names)}

    aggs = []
    for n in names:
        v = F.col(vcol[n])
        aggs += [
            F.count(v).alias(f"{vcol[n]}_n"),
            F.min(v).alias(f"{vcol[n]}_min"),
            F.max(v).alias(f"{vcol[n]}_max"),
            F.percentile_approx(v, [0.5 - 2.0 / ACCURACY, 0.5 + 2.0 / ACCURACY], ACCURACY).alias(f"{vcol[n]}_q"),
        ]
    first = src.agg(*aggs).first()

    targets: list[_Target] = []
    for n in names:
        count = first[f"{vcol[n]}_n"]
        if count == 0:
            continue
        ranks = [(count + 1) // 2] if count % 2 else [count // 2, count // 2 + 1]
        q = first[f"{vcol[n]}_q"]
        for r in ranks:
            targets.append(_Target(n, r, lo=float(q[0]), hi=float(q[1])))

    # A column small enough to gather whole needs no bracket: take its full range.
    for t in targets:
        n = first[f"{vcol[t.column]}_n"]
        if n <= gather_limit:
            t.lo = float(first[f"{vcol[t.column]}_min"])
            t.hi = float(first[f"{vcol[t.column]}_max"])
            t.below, t.inside = 0, n
    bracketed = [t for t in targets if first[f"{vcol[t.column]}_n"] > gather_limit]

    # Exact counts below and inside the approximate brackets.
    aggs = []
    for i, t in enumerate(bracketed):
        v = F.col(vcol[t.column])
        aggs += [
            F.count_if(v < F.lit(t.lo)).alias(f"b{i}"),
            F.count_if((v >= F.lit(t.lo)) & (v <= F.lit(t.hi))).alias(f"i{i}"),
        ]
    if aggs:
        counts = src.agg(*aggs).first()
        for i, t in enumerate(bracketed):
            t.below, t.inside = counts[f"b{i}"], counts[f"i{i}"]
            if not (t.below < t.rank <= t.below + t.inside):
                # The sketch missed; fall back to the whole value range.
                t.lo = float(first[f"{vcol[t.column]}_min"])
                t.hi = float(first[f"{vcol[t.column]}_max"])
                t.below = 0
                t.inside = first[f"{vcol[t.column]}_n"]

    def settle(t: _Target) -> bool:
        if t.lo == t.hi:
            t.value = t.lo
            return True
        return False

    active = [t for t in targets if not settle(t)]
    while True:
        big = [t for t in active if t.inside > gather_limit]
        if not big:
            break
        _histogram_pass(src, vcol, big, buckets)
        active = [t for t in active if not settle(t)]

    if active:
        _gather_pass(src, vcol, active)

    out: dict[str, float | None] = {n: None for n in names}
    for n in names:
        picked = [t.value for t in targets if t.column == n]
        if picked:
            out[n] = sum(picked) / len(picked)
    return out


def _bracket_struct(i: int, t: _Target, v: Column, with_bucket: int | None) -> Column:
    inside = (v >= F.lit(t.lo)) & (v <= F.lit(t.hi))
    fields = [F.lit(i).alias("t"), v.alias("v")]
    if with_bucket is not None:
        width = t.hi - t.lo
        bucket = F.least(F.floor((v - F.lit(t.lo)) / F.lit(width) * F.lit(with_bucket)), F.lit(with_bucket - 1))
        fields.append(bucket.cast("int").alias("b"))
    return F.when(inside, F.struct(*fields))


def _histogram_pass(src: DataFrame, vcol: dict[str, str], targets: list[_Target], buckets: int) -> None:
    structs = [_bracket_struct(i, t, F.col(vcol[t.column]), buckets) for i, t in enumerate(targets)]
    hist = (
        src.select(F.explode(F.filter(F.array(*structs), lambda s: s.isNotNull())).alias("e"))
        .groupBy(F.col("e.t").alias("t"), F.col("e.b").alias("b"))
        .agg(F.count(F.lit(1)).alias("n"), F.min("e.v").alias("lo"), F.max("e.v").alias("hi"))
        .collect()
    )
    per_target: dict[int, list] = {}
    for row in hist:
        per_target.setdefault(row["t"], []).append(row)
    for i, t in enumerate(targets):
        want = t.rank - t.below
        running = 0
        for row in sorted(per_target.get(i, []), key=lambda r: r["b"]):
            if running + row["n"] >= want:
                t.lo, t.hi = float(row["lo"]), float(row["hi"])
                t.below += running
                t.inside = row["n"]
                break
            running += row["n"]


def _gather_pass(src: DataFrame, vcol: dict[str, str], targets: list[_Target]) -> None:
    """Sort each target's bracket (at most `gather_limit` values, in one task per target) and pick its rank;
    only the picked values reach the driver."""
    structs = [_bracket_struct(i, t, F.col(vcol[t.column]), None) for i, t in enumerate(targets)]
    position = F.create_map(*[x for i, t in enumerate(targets) for x in (F.lit(i), F.lit(t.rank - t.below))])
    rows = (
        src.select(F.explode(F.filter(F.array(*structs), lambda s: s.isNotNull())).alias("e"))
        .groupBy(F.col("e.t").alias("t"))
        .agg(F.sort_array(F.collect_list("e.v")).alias("vs"))
        .select("t", F.element_at("vs", position[F.col("t")]).alias("v"))
        .collect()
    )
    by_target = {row["t"]: row["v"] for row in rows}
    for i, t in enumerate(targets):
        t.value = float(by_target[i])
