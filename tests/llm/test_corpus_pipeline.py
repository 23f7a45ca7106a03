import zlib

from corpus_pipeline import keep_one_of_each_group, pack_into_sequences
from tests.llm.corpora import documents, random_words


def test_one_of_repeated_rows_stays(spark):
    texts = [" ".join(random_words(i, 40)) for i in range(4)]
    docs = documents(spark, [*texts, texts[1], None])
    kept = keep_one_of_each_group(spark, docs.union(docs), "")
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 1, 2, 3, 5] and kept.columns == docs.columns


def test_sequences_hold_their_token_ids(spark):
    rows = pack_into_sequences(spark, documents(spark, ["one two three", None, "word " * 3000]), "").collect()
    assert {r["doc_id"] for r in rows} == {0, 1, 2}
    assert all(len(r["ids"]) == 4 * r["length"] and zlib.crc32(r["ids"]) == r["ids_crc32"] for r in rows)
