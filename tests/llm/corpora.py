"""Small document tables that the tests of the corpus operators share."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Made-up rows: null, empty, blank and very long texts, odd white space, repeated rows and a null id.
ODD_TEXTS = [None, "", " \t\n", "one", "One two three", "a b c d e", "A b C d e", "x y　z \x1c w\x0bv", "don't <|endoftext|> stop",
             "é ́e café 你好世界 12345", "word " * 3000, "z" * 5000, " \n\n  gap \n\n wide  "]


def documents(spark, texts, **columns):
    """A documents table of `texts` with ids from 0."""
    rows = [(i, t, columns.get("lang", "en"), f"src{i % 3}", None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_documents(spark):
    rows = [(i, t, None if i % 4 == 0 else "en", None if i % 5 == 0 else "src0", None) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[4], rows[4], (None, "an id is missing here", None, None, None)], SCHEMA)


def random_words(seed: int, n: int, vocabulary: int = 400) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]
