import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from riskspark.llm.chat_formatting import FOLLOWS, format_conversations, moves, repair
from riskspark.llm import language_model
from riskspark.llm.language_model import ORDER, held_out, partial_matching, score_texts, symbols
from riskspark.llm.nearest_neighbours import nearest_neighbours
from riskspark.llm.source_mixing import calibrated, mix_sources, rake
from tests.llm.corpora import documents, odd_documents, random_words


def test_raked_weights_meet_all_targets(spark):
    rng = random.Random(1)
    rows = [(a, b, c, rng.randrange(10, 5000)) for a in "xyz" for b in "pq" for c in "mn"]
    cells = rake(spark.createDataFrame(rows, "source string, lang string, topic string, tokens long"), flattening=0.5)
    found = cells.toPandas()
    assert abs((found.weight * found.tokens).sum() - 1) < 0.01
    for name in ("source", "lang", "topic"):
        have = (found.weight * found.tokens).groupby(found[name]).sum()
        want = found.tokens.groupby(found[name]).sum() ** 0.5
        assert np.allclose(have, want / want.sum(), rtol=0.01)
    sampled = calibrated(cells, 0.6).toPandas()
    assert abs((sampled.times * sampled.tokens).sum() / sampled.tokens.sum() - 0.6) < 0.02


def test_sample_meets_targets_of_scarce_values(spark):
    # Made-up texts: one source and one topic have far fewer than their targets ask for.
    rows = [(i, "a | b " * 2 + "c d" if i % 20 == 0 else "a b c d e f g h i j", "rare" if i % 25 == 1 else "usual", "en") for i in range(20000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    found = mix_sources(docs, flattening=0.5, kept=0.7).toPandas()
    sample = found.n_tokens * found.copies
    assert abs(sample.sum() / found.n_tokens.sum() - 0.7) < 0.02
    for name in ("source", "topic"):
        want = found.n_tokens.groupby(found[name]).sum() ** 0.5
        assert np.allclose(sample.groupby(found[name]).sum() / sample.sum(), want / want.sum(), rtol=0.05)


def test_mixing_keeps_every_row_and_its_columns(spark):
    docs = odd_documents(spark).withColumn("weight", F.lit("a clashing name"))
    rows = mix_sources(docs).collect()
    assert len(rows) == docs.count() and all(0 < r["probability"] <= 1 for r in rows)
    assert mix_sources(docs.limit(0)).count() == 0


def cheapest(roles, state=""):
    if not roles:
        return 0
    return min(price + cheapest(roles[1:], after) for price, _, after, _ in moves(state, roles[0]))


def test_repairs_are_cheapest_and_legal():
    rng = random.Random(2)
    for _ in range(200):
        roles = [rng.choice(["system", "user", "assistant", None, "tool"]) for _ in range(rng.randrange(1, 7))]
        ends = repair(roles, "")
        cost, steps = min(ends.values())
        assert cost == cheapest(roles)
        state = ""
        for action, role, between in steps:
            for step in [between] * bool(between) + [role] * (action != "join"):
                assert step in FOLLOWS[state]
                state = step


def test_conversations_across_blocks_equal_one_solution(spark):
    # Made-up turns, with a conversation longer than a block and odd rows.
    rng = random.Random(3)
    roles = [rng.choice(["user", "assistant", "system"]) for _ in range(700)]
    turns = [(1, i, r, f"t{i}") for i, r in enumerate(roles)] + [(2, 0, "user", None), (2, 1, None, "b"), (2, None, "tool", "c"), (None, 0, "user", "d")]
    rows = format_conversations(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()
    prices = {"keep": 0, "join": 1, "insert": 2, "relabel": 3, "empty": 0}
    long = sorted((r for r in rows if r["conv_id"] == 1), key=lambda r: r["place"])
    assert sum(prices[r["action"]] for r in long) == min(c for c, _ in repair(roles, "").values())
    assert sum(r["action"] != "empty" for r in long) == 700
    text = "".join(r["text"] for r in sorted((r for r in rows if r["conv_id"] == 2), key=lambda r: r["place"]))
    assert text == "<|user|>\n\n<|assistant|>\nb\n<|user|>\nc\n" and {r["conv_id"] for r in rows} == {1, 2}


def plain_neighbours(vectors, query):
    return sorted((float(np.sqrt(((np.array(v) - np.array(vectors[query])) ** 2).sum())), k) for k, v in vectors.items() if k != query)[:10]


def test_neighbours_are_exact_and_nearly_complete(spark):
    rng = np.random.default_rng(1)
    vectors = {i: rng.normal(size=24).round(3).tolist() for i in range(1500)}
    vectors |= {i: vectors[100] for i in range(2000, 2060)}  # more copies than an answer has places
    odd = [(9000, None), (9100, [0.0] * 24), (9200, [float("nan")] * 24), (9300, [None] * 24), (None, vectors[1]), (100, vectors[100])]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>")
    rows = nearest_neighbours(table, F.col("vec_id") % 100 == 0).collect()
    queries = [k for k in vectors if k % 100 == 0]
    assert len(rows) == 10 * len(queries)
    hits = 0
    for query in queries:
        own = sorted((r for r in rows if r["query_id"] == query), key=lambda r: r["rank"])
        assert [(r["score"], r["vec_id"]) for r in own] == sorted((r["score"], r["vec_id"]) for r in own)
        found = {r["vec_id"]: r["score"] for r in own}
        hits += sum(k in found and abs(found[k] - s) < 1e-9 for s, k in plain_neighbours(vectors, query))
    assert hits >= 0.9 * len(rows)
    few = nearest_neighbours(table.where("vec_id < 4"), F.col("vec_id") % 100 == 0).collect()
    assert [(r["vec_id"], r["rank"]) for r in sorted(few, key=lambda r: r["rank"])] == [(k, i + 1) for i, (_, k) in enumerate(plain_neighbours({i: vectors[i] for i in range(4)}, 0))]
    assert nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def plain_model(texts):
    return partial_matching(*(c.astype(t) for c, t in zip(np.unique(symbols(pa.array(texts, pa.string()))[0], return_counts=True), (np.uint64, float))))


def test_next_bytes_share_all_probability():
    model = plain_model([" ".join(random_words(i, 60, 30)) for i in range(40)])
    for context in (b"w1 w2", b"\n\n\n\n\n", b"zzzzz", b"zzzzw", b"zz w1"):
        grams = np.array([int.from_bytes(context + bytes([b]), "big") & ((1 << (8 * ORDER + 8)) - 1) for b in range(256)], np.uint64)
        assert abs((10 ** model.log10(grams)).sum() - 1) < 1e-4


def test_scores_equal_plain_counts_and_beat_them(spark):
    texts = [" ".join(random_words(i % 30, 80, 3000)) + f" only{i}" for i in range(300)] + [None, "", "New WORDS here"]
    docs = documents(spark, texts)
    training = docs.where(~held_out())
    model = plain_model([r["text"] for r in training.collect()])
    learned = [t for r in training.collect() for t in [*(r["text"] or "").lower().split(), "\n"]]
    counts = {}
    for token in learned:
        counts[token] = counts.get(token, 0) + 1
    rows = {r["doc_id"]: r for r in score_texts(docs, ~held_out()).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        tokens = [*(text or "").lower().split(), "\n"]
        base = sum(np.log10((counts.get(t, 0) + 1) / (len(learned) + len(counts) + 1)) for t in tokens)
        r = rows[i]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(tokens), sum(t in counts for t in tokens), len(learned))
        assert abs(r["base_score"] - base) < 1e-6 * abs(base) and r["score"] < 0
        assert abs(r["score"] - model.log10(symbols(pa.array([text], pa.string()))[0]).sum()) < 1e-4 * abs(r["score"])
    assert np.mean([rows[i]["score"] > rows[i]["base_score"] for i in range(300)]) > 0.9
    odd = odd_documents(spark)
    assert score_texts(odd, F.lit(False)).count() == odd.count() and score_texts(odd.limit(0), F.lit(True)).count() == 0


def test_scores_do_not_depend_on_blocks(spark, monkeypatch):
    docs = documents(spark, [" ".join(random_words(i, 60, 500)) for i in range(80)]).coalesce(1)
    whole = sorted((r["doc_id"], r["n_known"], round(r["score"], 3)) for r in score_texts(docs, ~held_out()).collect())
    for name, size in (("BLOCK_BYTES", 1000), ("PREDICTED_AT_ONCE", 50)):
        monkeypatch.setattr(language_model, name, size)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        assert sorted((r["doc_id"], r["n_known"], round(r["score"], 3)) for r in score_texts(docs, ~held_out()).collect()) == whole
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
