import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from riskspark.llm.packing import pack_documents, plan_sequences
from riskspark.llm.tokens import PieceCounts, WordIds, token_counts, tokenizer_path
from riskspark.llm.words import Words, slices
from tests.llm.corpora import ODD_TEXTS, documents, odd_documents


def test_words_are_runs_between_spaces_and_hash_alike():
    texts = [*ODD_TEXTS, "same words", "x same", "words same\nwords"]
    found = Words(pa.array(texts))
    expected = [re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode()) for t in texts]
    got = [bytes(found.data[a:b]) for a, b in zip(found.starts, found.ends)]
    assert got == [w for words in expected for w in words]
    assert found.counts.tolist() == [len(w) for w in expected]
    by_hash = defaultdict(set)
    for word, value in zip(got, found.hashes().tolist()):
        by_hash[value].add(word)
    assert len(by_hash) == len(set(got)) and all(len(w) == 1 for w in by_hash.values())
    starts, runs = found.windows(3)
    assert runs.tolist() == [max(len(w) - 2, 0) for w in expected] and len(starts) == runs.sum()


def test_slices_keep_every_row():
    batch = pa.record_batch({"text": pa.array(["a" * 900_000, None, "b" * 3_000_000, "", "c"] * 3)})
    parts = list(slices(iter([batch])))
    assert len(parts) > 3 and pa.Table.from_batches(parts)["text"].to_pylist() == batch["text"].to_pylist()


def random_texts(n: int) -> list[str]:
    rng = random.Random(5)
    letters = "ab Zé' \n\t\x1c\x85  12.!你́s "
    return ["".join(rng.choice(letters) for _ in range(rng.randrange(40))) for _ in range(n)]


def test_tokens_equal_those_of_the_library():
    texts = [t or "" for t in ODD_TEXTS] + random_texts(3000)
    path = tokenizer_path("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    assert PieceCounts(path).count(texts) == [len(library.encode(t, add_special_tokens=False)) for t in texts]
    path = tokenizer_path("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    ids = [np.frombuffer(x, "<u4").tolist() for x in WordIds(path).encode([t.encode() for t in texts])]
    assert ids == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_token_counts_of_odd_rows(spark):
    docs = odd_documents(spark)
    rows = token_counts(docs, tokenizer_path("byte_bpe_50k.json")).collect()
    assert len(rows) == docs.count()
    by_id = {r["doc_id"]: r for r in rows}
    assert (by_id[0]["n_tokens"], by_id[0]["n_bytes"], by_id[0]["over_limit"]) == (0, 0, False)
    assert by_id[10]["over_limit"] and by_id[10]["n_bytes"] == 15000
    assert token_counts(docs.limit(0), tokenizer_path("byte_bpe_50k.json")).count() == 0


def test_a_plan_seats_every_piece_without_gaps():
    rng = random.Random(3)
    for counts in ({2048: 3}, {1: 5000}, {1500: 4, 600: 3, 500: 9, 48: 2}, {rng.randrange(1, 2049): rng.randrange(1, 40) for _ in range(300)}):
        filled, seated = defaultdict(list), Counter()
        for length, rank, number, first, offset in plan_sequences(counts, 2048).tolist():
            assert rank == seated[length]
            seated[length] += number
            for k in range(number):
                filled[first + k].append((offset, length))
        assert seated == Counter(counts)
        for parts in filled.values():
            at = 0
            for offset, length in sorted(parts):
                assert offset == at
                at += length
            assert at <= 2048
        tokens = sum(a * b for a, b in counts.items())
        assert len(filled) <= 1.23 * -(-tokens // 2048) + 1


def test_packed_pieces_are_the_documents_tokens(spark):
    docs = documents(spark, [*ODD_TEXTS, "alpha beta " * 700, *random_texts(60)]).repartition(3)
    path = tokenizer_path("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    pieces, filled = defaultdict(list), defaultdict(list)
    for r in pack_documents(docs, path, capacity=256, with_ids=True).collect():
        pieces[r["doc_id"]].append(r)
        filled[r["sequence_id"]].append((r["offset"], r["length"]))
        assert r["ids_crc32"] == zlib.crc32(r["ids"]) and r["length"] == len(r["ids"]) // 4
    assert set(pieces) == set(texts)
    for doc_id, parts in pieces.items():
        parts.sort(key=lambda r: r["piece"])
        ids = np.frombuffer(b"".join(r["ids"] for r in parts), "<u4").tolist()
        assert ids == [*library.encode(texts[doc_id] or "", add_special_tokens=False).ids, 0]
        assert [r["start"] for r in parts] == [256 * k for k in range(len(parts))]
    for parts in filled.values():
        ends = [0, *np.cumsum([n for _, n in sorted(parts)]).tolist()]
        assert [at for at, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 256


def test_packing_odd_and_empty_tables(spark):
    path = tokenizer_path("word_bpe_49k.json")
    docs = odd_documents(spark).withColumns({"length": docs_length(), "task": docs_length()})
    rows = pack_documents(docs, path).collect()
    assert sum(r["piece"] == 0 for r in rows) == docs.count()
    assert len({(r["sequence_id"], r["offset"]) for r in rows}) == len(rows)
    assert pack_documents(docs.limit(0), path).count() == 0


def docs_length():
    from pyspark.sql import functions as F

    return F.lit("a column of the same name as one the operator makes")
