import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskspark.llm.substring_dedup import PassageFinder, passage_groups, remove_repeats
from tests.llm.corpora import ODD_TEXTS, documents, odd_documents, random_words


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def without_repeats(texts: dict, window: int) -> dict:
    first, kept = {}, {}
    for doc_id in sorted(texts):
        words = split(texts[doc_id])
        for i in range(len(words) - window + 1):
            first.setdefault(tuple(words[i:i + window]), doc_id)
    for doc_id, text in texts.items():
        words = split(text)
        gone = np.zeros(len(words), bool)
        for i in range(len(words) - window + 1):
            if first[tuple(words[i:i + window])] < doc_id:
                gone[i:i + window] = True
        kept[doc_id] = (len(words), int(gone.sum()), [w for w, g in zip(words, gone) if not g])
    return kept


def overlapping_texts(seed: int, window: int) -> list[str]:
    """Texts pieced together from a few shared passages around the window's length, repeated words among them."""
    rng = random.Random(seed)
    passages = [random_words(seed * 50 + i, rng.choice([window - 1, window, window + 1, 2 * window, 5 * window])) for i in range(8)]
    passages += [["same"] * (2 * window), passages[0][5:] + passages[1]]
    texts = []
    for i in range(80):
        parts = [random_words(seed * 1000 + i, rng.randrange(30)), rng.choice(passages), random_words(seed * 999 + i, rng.randrange(9)), rng.choice(passages)]
        texts.append(rng.choice([" ", "\n", " \t"]).join(w for p in parts[:rng.randrange(1, 5)] for w in p))
    return texts + [texts[3], texts[5] + " end"]


@pytest.mark.parametrize(("seed", "window"), [(1, 50), (2, 20)])
def test_removed_words_equal_those_of_plain_windows(spark, seed, window):
    texts = dict(enumerate([*ODD_TEXTS, *overlapping_texts(seed, window)]))
    docs = documents(spark, texts.values()).repartition(4)
    rows = remove_repeats(docs, window).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], split(r["text"])) for r in rows} == without_repeats(texts, window)
    assert all(r["text"] == texts[r["doc_id"]] for r in rows if not r["n_removed"])


def test_finder_covers_parts_of_a_passage():
    passage = [str(i) for i in range(200)]
    found = PassageFinder([" ".join(passage)]).covered(["x", *passage[70:120], "y", *passage[10:59]])
    assert found.tolist() == [False] + [True] * 50 + [False] * 50
    assert not PassageFinder([]).covered(["a"] * 60).any()


def test_odd_and_empty_tables(spark):
    long = " ".join(random_words(1, 70))
    docs = odd_documents(spark).union(spark.createDataFrame([(None, long, "en", None, 1), (90, long, None, None, 1)], odd_documents(spark).schema))
    docs = docs.withColumns({"n_words": F.lit("a clashing name"), "first": F.lit(1), "spans": F.lit(2)})
    rows = remove_repeats(docs).collect()
    assert len(rows) == docs.count() and sum(r["n_removed"] for r in rows) == 0
    assert remove_repeats(docs.limit(0)).count() == 0


def test_checksum_is_of_words_joined_by_one_space(spark, tmp_path):
    from riskspark.llm.substring_dedup import corpus_without_repeats

    documents(spark, [" a \n\n b\tc ", None]).write.parquet(str(tmp_path / "documents.parquet"))
    found = {r["doc_id"]: r["kept_sha256"] for r in corpus_without_repeats(spark, str(tmp_path)).collect()}
    assert found == {0: hashlib.sha256(b"a b c").hexdigest(), 1: hashlib.sha256(b"").hexdigest()}


def test_passages_of_huge_vocabularies_are_searched_in_groups():
    passages = [" ".join(f"w{k}_{i}" for i in range(n)) for k, n in enumerate([60, 300, 50, 120])]
    groups = passage_groups(passages, 50, 130)
    assert max(sum(len(p.split(" ")) for p in group) for group in groups) <= 130
    windows = {" ".join(p.split(" ")[i:i + 50]) for p in passages for i in range(len(p.split(" ")) - 49)}
    assert windows == {" ".join(p.split(" ")[i:i + 50]) for group in groups for p in group for i in range(len(p.split(" ")) - 49)}
    many = [" ".join(f"w{i}" for i in range(1_200_000))]
    text = ["x", *(f"w{i}" for i in range(999_970, 1_000_040)), "y"]
    covered = sum(PassageFinder(group).covered(text) for group in passage_groups(many))
    assert (covered > 0).tolist() == [False, *[True] * 70, False] and passage_groups([]) == [[]]
