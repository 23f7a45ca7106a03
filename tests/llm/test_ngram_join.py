import random
import re

import numpy as np
from pyspark.sql import functions as F

from riskspark.llm.components import connected_components
from riskspark.llm.ngram_join import near_duplicates, needed_overlap, trie_matches
from tests.llm.corpora import ODD_TEXTS, documents, odd_documents, random_words


def ngram_set(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def groups_by_all_pairs(texts: dict) -> dict:
    sets = {k: ngram_set(t) for k, t in texts.items()}
    group = {k: k for k in texts}

    def root(k):
        while group[k] != k:
            k = group[k]
        return k

    for a in texts:
        for b in texts:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                group[high] = low
    return {k: (len(sets[k]), root(k)) for k in texts}


def near_copies(seed: int) -> list[str]:
    """Texts with chains and clusters of copies around the similarity limit, and a line that many share."""
    rng, texts = random.Random(seed), []
    shared = random_words(99, 30)
    for i in range(25):
        words = random_words(seed * 100 + i, rng.choice([3, 6, 40, 150]))
        if i % 3 == 0:
            words = shared + words
        for _ in range(rng.choice([1, 1, 2, 8])):
            texts.append(" ".join(words))
            words = [w if rng.random() > 0.015 else f"x{rng.randrange(10**6)}" for w in words]
    rng.shuffle(texts)
    return texts


def test_groups_equal_those_of_all_pairs(spark):
    for seed in (1, 2):
        texts = dict(enumerate([*near_copies(seed), *ODD_TEXTS, "One TWO three"]))
        docs = documents(spark, texts.values()).repartition(5)
        got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(docs).collect()}
        assert got == groups_by_all_pairs(texts)


def test_trie_finds_what_plain_sets_find():
    rng = np.random.default_rng(3)
    base = np.sort(rng.choice(10**6, 60, replace=False)).astype(np.uint64)
    members = [np.sort(np.unique(np.concatenate([rng.choice(base, rng.integers(30, 61), replace=False),
                                                 rng.integers(0, 10**6, rng.integers(0, 12)).astype(np.uint64)]))) for _ in range(200)]
    members += [np.zeros(0, np.uint64), base]
    expected = [len(m) > 0 and len(np.intersect1d(base, m)) >= needed_overlap(60, len(m), 80) for m in members]
    assert trie_matches(base, members, 80) == expected and 5 < sum(expected) < 200


def test_odd_and_empty_tables(spark):
    docs = odd_documents(spark).withColumns({"component_id": F.lit("a clashing name"), "n": F.lit(None)})
    rows = near_duplicates(docs).collect()
    assert len(rows) == docs.count()
    by_id = {r["doc_id"]: r for r in rows}
    assert by_id[0]["n_shingles"] == 0 and by_id[0]["component_id"] == 0 and by_id[None]["component_id"] is None
    assert by_id[6]["component_id"] == 5
    assert near_duplicates(docs.limit(0)).count() == 0


def test_rows_that_repeat_an_id_join_the_groups_of_both(spark):
    a, b = (" ".join(random_words(i, 40)) for i in (1, 2))
    docs = spark.createDataFrame([(1, a), (2, b), (3, a), (3, b)], "doc_id long, text string")
    assert {(r["doc_id"], r["component_id"]) for r in near_duplicates(docs).collect()} == {(1, 1), (2, 1), (3, 1)}


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(7, 7)]
    random.Random(1).shuffle(edges)
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {(r["node"], r["component"]) for r in found} == {(i, 0) for i in range(1, 41)} | {(i, 100) for i in range(101, 150)}
