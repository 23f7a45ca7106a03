"""Repairs the order of roles in conversations and renders them for training.

A legal conversation may begin with a system turn and then alternates between user and
assistant, the user first. Dynamic programming finds the cheapest way to make a
conversation legal: join a turn to the one before it, give it another role, or insert an
empty turn. Conversations are cut into blocks of a bounded number of turns; each block is
solved from every state it can be entered in, and the blocks' costs are chained.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.session import ship_package, work_path

ROLES = ("system", "user", "assistant")
# What may follow each state: the beginning, then the roles.
FOLLOWS = {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
STATES = tuple(FOLLOWS)
KEEP, JOIN, INSERT, RELABEL = 0, 1, 2, 3  # costs
BLOCK_TURNS = 256
_NEVER = 1 << 40


def moves(state: str, role: str | None) -> list[tuple[int, str, str, str]]:
    """Ways to take a turn: cost, action, new state, and the role of an empty turn inserted before it."""
    found = []
    if role in FOLLOWS[state]:
        found.append((KEEP, "keep", role, ""))
    if role == state:
        found.append((JOIN, "join", state, ""))
    found += [(INSERT, "insert", role, between) for between in FOLLOWS[state] if role in FOLLOWS[between]]
    found += [(RELABEL, "relabel", other, "") for other in FOLLOWS[state] if other != role]
    return found


def repair(roles: list[str | None], entry: str) -> dict[str, tuple[int, list[tuple[str, str, str]]]]:
    """For each state the turns can end in, the least cost and the steps (action, role, inserted role)."""
    costs, back = {entry: 0}, []
    for role in roles:
        best: dict[str, tuple] = {}
        for state, cost in costs.items():
            for price, action, after, between in moves(state, role):
                if after not in best or cost + price < best[after][0]:
                    best[after] = (cost + price, state, (action, after, between))
        costs = {after: b[0] for after, b in best.items()}
        back.append(best)
    out = {}
    for end, cost in costs.items():
        steps, state = [], end
        for best in reversed(back):
            _, before, step = best[state]
            steps.append(step)
            state = before
        out[end] = cost, steps[::-1]
    return out


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per turn of the repaired conversations: conv_id, place, action, role, text.

    The texts of a conversation, in the order of `place`, are its rendering; a joined turn's text
    continues the one before it. Turns come in the order of their number, those without one last,
    equal ones by role and text; repeated turns are kept and joined. Null texts are
    empty, roles other than system, user and assistant are relabelled, and turns without a conv_id are left out.
    """
    spark = turns.sparkSession
    ship_package(spark)
    last = 1 << 42  # after all numbered blocks
    number = F.col("turn").cast("long")
    blocks = (turns.where("conv_id IS NOT NULL").select("conv_id", F.coalesce(F.floor(number / BLOCK_TURNS), F.lit(last)).cast("long").alias("block"),
                                                        F.struct(F.coalesce(number, F.lit(1 << 62)).alias("turn"), "role", F.coalesce("text", F.lit("")).alias("text")).alias("t"))
              .groupBy("conv_id", "block").agg(F.array_sort(F.collect_list("t")).alias("turns")))

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            costs = []
            for own in batch["turns"].to_pylist():
                roles = [t["role"] for t in own]
                ends = [repair(roles, state) for state in STATES]
                costs.append([e[s][0] if s in e else _NEVER for e in ends for s in STATES])
            yield pa.record_batch({c: batch[c] for c in batch.schema.names} | {"costs": pa.array(costs, pa.list_(pa.int64()))})

    path = work_path(spark, "conversations")
    costs_field = spark.createDataFrame([], "costs array<long>").schema["costs"]
    blocks.mapInArrow(solve, blocks.limit(0).schema.add(costs_field)).write.parquet(path)
    solved = spark.read.parquet(path)

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            plans = []
            for parts in batch["parts"].to_pylist():
                costs, back = {0: 0}, []
                for part in parts:
                    best = {}
                    for end in range(len(STATES)):
                        cost, start = min((c + part["costs"][s * len(STATES) + end], s) for s, c in costs.items())
                        if cost < _NEVER:
                            best[end] = cost, start
                    costs = {end: b[0] for end, b in best.items()}
                    back.append(best)
                state, plan = min(costs, key=lambda s: (costs[s], s)), []
                for part, best in zip(reversed(parts), reversed(back)):
                    plan.append({"block": part["block"], "enter": best[state][1], "leave": state})
                    state = best[state][1]
                plans.append(plan)
            kind = pa.list_(pa.struct([("block", pa.int64()), ("enter", pa.int32()), ("leave", pa.int32())]))
            yield pa.record_batch({"conv_id": batch["conv_id"], "plan": pa.array(plans, kind)})

    parts = solved.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("block", "costs"))).alias("parts"))
    plan_field = spark.createDataFrame([], "plan array<struct<block: long, enter: int, leave: int>>").schema["plan"]
    plans = parts.mapInArrow(chain, parts.select("conv_id").schema.add(plan_field)).select("conv_id", F.inline("plan"))

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[list] = [[], [], [], [], []]
            for conv_id, block, own, enter, leave in zip(*(batch[c].to_pylist() for c in ("conv_id", "block", "turns", "enter", "leave"))):
                _, steps = repair([t["role"] for t in own], STATES[enter])[STATES[leave]]
                place = block << 20
                for turn, (action, role, between) in zip(own, steps):
                    pieces = [("empty", between, f"<|{between}|>\n")] if between else []
                    text = turn["text"] if action == "join" else f"<|{role}|>\n{turn['text']}"
                    for piece in [*pieces, (action, role, text + "\n")]:
                        for column, value in zip(rows, (conv_id, place, *piece)):
                            column.append(value)
                        place += 1
            yield pa.record_batch([pa.array(rows[0], batch["conv_id"].type), pa.array(rows[1], pa.int64()), *(pa.array(r, pa.string()) for r in rows[2:])],
                                  names=["conv_id", "place", "action", "role", "text"])

    schema = parts.select("conv_id").schema.add("place", "long").add("action", "string").add("role", "string").add("text", "string")
    return solved.drop("costs").join(plans, ["conv_id", "block"]).mapInArrow(render, schema)


def corpus_conversations(spark, folder: str) -> DataFrame:
    """The folder's conversations, repaired and rendered."""
    return format_conversations(spark.read.parquet(f"{folder}/conversations.parquet"))
