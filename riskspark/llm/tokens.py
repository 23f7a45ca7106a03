"""Token ids and token counts of whole texts from public tokenizer files.

Both tokenizers here split texts at white space before they merge pieces, so
a text's tokens are those of its words. Each Python worker tokenizes a distinct word once
and looks the rest up, which is many times faster than encoding every text.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import cache
from unicodedata import normalize

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.llm.words import slices
from riskspark.session import ship_package

# A worker forgets its words beyond this number and looks them up anew, to bound its memory.
REMEMBERED_WORDS = 1_000_000

# White space as the tokenizers' own pattern knows it (Unicode property White_Space).
_WHITE = "\t-\r \x85\xa0" + "".join(map(chr, [0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
_PRE_TOKENS = re.compile(f"[{_WHITE}]*[^{_WHITE}]+|[{_WHITE}]+")

# The characters that stand for bytes in byte-level vocabularies: visible ones for themselves, the rest from 256 on.
_HIDDEN = [*range(33), *range(127, 161), 173]
_VISIBLE = {byte: 256 + n for n, byte in enumerate(_HIDDEN)}


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in `folder`, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(path: str):
    """The tokenizer of a .json file, running on the calling task's core alone."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


class WordIds:
    """Ids of texts, as little-endian unsigned 32-bit integers, from a tokenizer that ignores case and drops white space."""

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        self.known: dict[bytes, bytes] = {}

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        # Lower case would turn other spellings of a special token's name into that token.
        words = [(t if b"<|" in t else t.lower()).split() for t in (text or b"" for text in texts)]
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        self.learn(set().union(*words).difference(self.known))
        return [b"".join(map(self.known.__getitem__, w)) for w in words]

    def learn(self, words: set[bytes]) -> None:
        """Encodes new words.

        Letters are split from the stops and commas after them, so most words are
        letters alone, which need none of the tokenizer's steps but the last.
        """
        ended, others = [], []
        for word in words:
            stem = word.rstrip(b".,")
            letters = normalize("NFC", stem.decode()).lower()
            if not letters.isalpha() or "\u03a3" in stem.decode():  # sigma: its small form depends on its place
                others.append(word)
                continue
            if stem not in self.known:
                tokens = self.tokenizer.model.tokenize(letters.encode().decode("latin-1").translate(_VISIBLE))
                self.known[stem] = array("I", [t.id for t in tokens]).tobytes()
            if len(stem) < len(word):
                ended.append((word, stem, word[len(stem):]))
                others.append(word[len(stem):])
        others = list(set(others).difference(self.known))
        ids = self.tokenizer.encode_batch_fast([w.decode() for w in others], add_special_tokens=False)
        self.known.update(zip(others, (array("I", x.ids).tobytes() for x in ids)))
        self.known.update((word, self.known[stem] + self.known[end]) for word, stem, end in ended)


@cache
def word_ids(path: str) -> WordIds:
    """The encoder of a file, kept by a Python worker from one task to the next."""
    return WordIds(path)


class PieceCounts:
    """Numbers of tokens of texts from a byte-level tokenizer."""

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, int] = {}

    def count(self, texts: list[str | None]) -> list[int]:
        """Counts per text. White space stays with the word after it, as the tokenizer splits it."""
        texts = [t or "" for t in texts]
        # A special token's name in a text is one token to the library, whatever stands around it.
        whole = [any(s in t for s in self.special) for t in texts]
        pre_tokens = [[] if w else _PRE_TOKENS.findall(t) for t, w in zip(texts, whole)]
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        new = list(set().union(*pre_tokens).difference(self.known))
        self.known.update(zip(new, map(len, self.tokenizer.encode_batch_fast(new, add_special_tokens=False))))
        return [len(self.tokenizer.encode(t, add_special_tokens=False)) if w else sum(map(self.known.__getitem__, p))
                for t, w, p in zip(texts, whole, pre_tokens)]


@cache
def piece_counts(path: str) -> PieceCounts:
    """The counter of a file, kept by a Python worker from one task to the next."""
    return PieceCounts(path)


def token_counts(docs: DataFrame, path: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every text: doc_id, n_bytes, n_tokens, over_limit.

    Null and empty texts have no tokens. Pieces are counted once per distinct
    pre-token of a worker and joined there to the texts' pre-tokens: shuffled over
    the whole corpus, these would weigh more than the texts themselves.
    Repeated rows are counted each by itself.
    """
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_counts(path)
        for batch in slices(batches):
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_tokens": pa.array(pieces.count(batch["text"].to_pylist()), pa.int64()),
                                   "n_bytes": batch["n_bytes"]})

    texts = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return (texts.mapInArrow(count, texts.select("doc_id").schema.add("n_tokens", "long").add("n_bytes", "long"))
            .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))


def token_pieces(batches: Iterator[pa.RecordBatch], path: str, capacity: int) -> Iterator[dict[str, list]]:
    """Pieces of at most `capacity` ids of each text and a closing id 0, slice by slice."""
    encoder = word_ids(path)
    for batch in slices(batches):
        out: dict[str, list] = {k: [] for k in ("doc_id", "piece", "start", "length", "ids_crc32", "ids")}
        for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"].cast(pa.binary()).to_pylist())):
            ids += bytes(4)
            for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                part = ids[at:at + 4 * capacity]
                for key, value in zip(out, (doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part), part)):
                    out[key].append(value)
        yield out


def corpus_token_counts(spark, folder: str) -> DataFrame:
    """Token counts of the folder's documents against a context of 1024 tokens."""
    return token_counts(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_path("byte_bpe_50k.json"))
