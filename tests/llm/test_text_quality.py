import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from riskspark.llm.quality_classifier import fit_quality, held_out, score_quality, train_embeddings
from riskspark.llm.quality_rules import SYMBOLS, common_words, divergence, judge_texts, text_counts
from riskspark.llm.words import Words
from tests.llm.corpora import ODD_TEXTS, documents, odd_documents, random_words


def made_up_texts(n: int, seed: int = 1):
    """Made-up prose (label 1) and texts of one repeated word or shouting (label 0)."""
    rng, texts, labels = random.Random(seed), [], []
    for i in range(n):
        words = random_words(seed * n + i, rng.randrange(20, 200))
        bad = i % 4 == 0
        if bad:
            words = [words[0]] * len(words) if i % 8 else [w.upper() + "!!" for w in words]
        texts.append(" ".join(words))
        labels.append(int(not bad))
    return texts, labels


def test_classifier_tells_held_out_texts_apart(spark):
    texts, labels = made_up_texts(800)
    docs = documents(spark, texts)
    marks = spark.createDataFrame(list(enumerate(labels)), "doc_id long, quality int")
    model = fit_quality(docs, marks)
    rows = score_quality(docs, model).join(marks, "doc_id").where(held_out()).collect()
    assert len(rows) == sum(zlib.crc32(str(i).encode()) % 4 == 2 for i in range(800))
    assert sum((r["score"] >= 0.7) == r["quality"] for r in rows) >= 0.97 * len(rows)


def test_held_out_labels_are_never_learned(spark):
    texts, labels = made_up_texts(200)
    docs = documents(spark, texts)
    marks = spark.createDataFrame(list(enumerate(labels)), "doc_id long, quality int")
    turned = marks.withColumn("quality", F.when(held_out(), 1 - F.col("quality")).otherwise(F.col("quality")).cast("int"))
    a, b = (fit_quality(docs, m) for m in (marks, turned))
    assert a.bias == b.bias and (a.weights == b.weights).all()


def test_classifier_scores_odd_rows(spark):
    docs = odd_documents(spark).withColumn("score", F.lit("a clashing name"))
    nothing = spark.createDataFrame([], "doc_id long, quality int")
    rows = score_quality(docs, fit_quality(docs, nothing)).collect()
    assert len(rows) == docs.count() and {r["score"] for r in rows} == {0.5}
    texts, labels = made_up_texts(60)
    model = train_embeddings(pa.array(texts), np.array(labels))
    assert all(0 <= x <= 1 for x in model.scores(pa.array(ODD_TEXTS)))
    assert score_quality(docs.limit(0), model).count() == 0


def plain_counts(text: str | None) -> tuple:
    text = text or ""
    word = re.compile(r"[^\x20\x09-\x0D]+")
    words = word.findall(text)
    runs = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines, seen, again = text.split("\n"), set(), 0
    for line in lines:
        if word.search(line):
            again += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), sum(c in SYMBOLS for c in text), again, len(repeated)


def test_counts_equal_plain_python():
    rng = random.Random(2)
    texts = [*ODD_TEXTS, "a b c a b c", "a b c\na b c\n\n\na b c", "x\r\nx\nx", "\n", "#1 <é|é> $"]
    texts += ["".join(rng.choice("ab  \n#é") for _ in range(rng.randrange(60))) for _ in range(2000)]
    got = text_counts(Words(pa.array(texts)))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert [tuple(int(got[n][i]) for n in names) for i in range(len(texts))] == [plain_counts(t) for t in texts]


def test_divergence_is_zero_for_equal_and_one_for_disjoint(spark):
    rows = [([1.0, 3.0], [2.0, 6.0]), ([1.0, 0.0], [0.0, 5.0])]
    found = [r[0] for r in spark.createDataFrame(rows, "a array<double>, b array<double>").select(divergence(F.col("a"), F.col("b"))).collect()]
    assert abs(found[0]) < 1e-7 and abs(found[1] - 1) < 1e-9


def test_rules_keep_prose_and_reject_noise(spark):
    usual = ["the", "of", "and", "to", "in"]
    rng = random.Random(4)
    prose = [" ".join(w if rng.random() < 0.6 else rng.choice(usual) for w in random_words(i, 150, 5000)) for i in range(120)]
    docs = documents(spark, [*prose, prose[0].upper(), "short text of the day", " ".join(["again and again"] * 40)])
    kept = {r["doc_id"]: (r["base_failed"], r["kept"]) for r in judge_texts(docs).collect()}
    assert all(kept[i] == (False, True) for i in range(120))
    assert kept[120] == (False, False) and kept[121] == (True, False) and kept[122] == (True, False)


def test_rare_languages_are_compared_with_their_own_texts_only(spark):
    # Made-up texts: rare languages have 1 of 1,500 documents each, one of them in another script than all others.
    greek = " ".join("αβγδεζηθ"[i % 8] * (i % 7 + 1) + "κλμνξοπρ"[i // 8 % 8] for i in range(60))
    rows = [(i, "en", " ".join(random_words(i, 60))) for i in range(1500)]
    rows += [(2000, "el", greek), (2001, None, greek), (2002, "la", rows[0][2]), (2003, "la", "too short")]
    rows += [(3000 + i, f"rare{i}", rows[i][2]) for i in range(20)]
    kept = {r["doc_id"]: (r["kept"], r["word_distance"] is None) for r in judge_texts(spark.createDataFrame(rows, "doc_id long, lang string, text string")).collect()}
    assert kept[2000] == kept[2001] == kept[2002] == (True, True) and kept[2003] == (False, True) and not kept[0][1]


def test_common_words_count_everywhere(spark):
    # Made-up texts of words that are all rare: the commonest one is one in a thousand.
    rows = [("en", " ".join(["usual", *(f"w{i}x{k}" for k in range(999))])) for i in range(20)]
    docs = spark.createDataFrame(rows, "lang string, text string")
    expected = Words(pa.array(["usual"])).hashes().view(np.int64).tolist()
    for parts in (1, 7):
        assert [r["common"] for r in common_words(docs.repartition(parts), 1).collect()] == [expected]


def test_rules_on_odd_and_empty_tables(spark):
    docs = odd_documents(spark).withColumn("n_words", F.lit("a clashing name"))
    rows = judge_texts(docs).collect()
    assert len(rows) == docs.count() and all(r["kept"] is not None for r in rows)
    assert judge_texts(docs.limit(0)).count() == 0
