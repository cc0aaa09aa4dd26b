"""Byte-level BPE encoding and decoding by rank files.

A piece of text starts as single bytes; the adjacent pair with the lowest rank
merges first, the leftmost of equals. A segment tree over the byte positions
keeps the leftmost lowest rank at its root, so a merge costs three logarithmic
updates and a piece of n bytes n log n steps, also when it has no spaces at all.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagebasket.llm.corpus import read_table, spaced_words

#: How the vocabularies split text before merging: contractions, letters, numbers, other signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED_WORDS = 300_000


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one piece; every single byte must have a rank."""
    if piece in ranks:
        return [ranks[piece]]
    count = len(piece)
    size = 1 << (count - 1).bit_length()
    none = len(ranks) << 40
    parts = [piece[i:i + 1] for i in range(count)]
    after, before = list(range(1, count + 1)), list(range(-1, count - 1))
    # A leaf holds rank and position in one number, so the smallest is the leftmost pair of the lowest rank.
    tree = [none] * (2 * size)
    for i in range(count - 1):
        rank = ranks.get(piece[i:i + 2])
        if rank is not None:
            tree[size + i] = rank << 40 | i
    for i in range(size - 1, 0, -1):
        tree[i] = min(tree[2 * i], tree[2 * i + 1])

    def update(i: int) -> None:
        following = after[i]
        rank = ranks.get(parts[i] + parts[following]) if parts[i] and following < count else None
        at = size + i
        tree[at] = none if rank is None else rank << 40 | i
        while at > 1:
            at >>= 1
            low = min(tree[2 * at], tree[2 * at + 1])
            if tree[at] == low:
                break
            tree[at] = low

    while (lowest := tree[1]) < none:
        i = lowest & (1 << 40) - 1
        gone = after[i]
        parts[i] += parts[gone]
        parts[gone] = b""
        after[i] = after[gone]
        if after[i] < count:
            before[after[i]] = i
        update(gone)
        update(i)
        if before[i] >= 0:
            update(before[i])
    return [ranks[p] for p in parts if p]


class BytePairs:
    """Encoder and decoder of one rank file's vocabulary."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks = ranks
        self.bytes = {rank: piece for piece, rank in ranks.items()}
        self.pattern = regex.compile(pattern)
        self.words: dict[str, tuple[int, ...]] = {}
        self.pieces: dict[str, list[int]] = {}

    def _pieces(self, text: str) -> tuple[int, ...]:
        ids = []
        for piece in self.pattern.findall(text):
            known = self.pieces.get(piece)
            if known is None:
                known = merge(piece.encode("utf-8"), self.ranks)
                if len(self.pieces) < REMEMBERED_WORDS:
                    self.pieces[piece] = known
            ids += known
        return tuple(ids)

    def encode(self, text: str) -> list[int]:
        """Ids of a text, without special tokens. Frequent words are merged once and remembered."""
        first, *rest = spaced_words(text)
        ids = list(self._pieces(first))
        words, extend = self.words, ids.extend
        for word in rest:
            known = words.get(word)
            if known is None:
                known = self._pieces(" " + word)
                if len(words) < REMEMBERED_WORDS:
                    words[word] = known
            extend(known)
        return ids

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.bytes.__getitem__, ids))


@lru_cache(maxsize=2)
def load(path: str) -> BytePairs:
    """Read a rank file: a base64 piece and its rank per line. Kept per Python process."""
    with open(path, "rb") as lines:
        return BytePairs({base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines) if piece})


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """doc_id and ids (array of int) of every whole text; a null text counts as empty and has no ids.

    ``ranks_path`` must name the rank file on every machine.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = load(ranks_path)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = [pairs.encode(t or "") for t in part["text"].to_pylist()]
                yield pa.record_batch({"doc_id": part["doc_id"], "ids": pa.array(ids, pa.list_(pa.int32()))})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .mapInArrow(run, "doc_id long, ids array<int>")


def round_trip(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode every text, decode the ids again, and return the digests of both.

    doc_id, n_tokens, ids_sha256 (decimal ids joined by commas), decoded_sha256
    (the decoded bytes). Ids and texts never leave the task that made them.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = load(ranks_path)
        names = {i: str(i) for i in pairs.bytes}
        for batch in batches:
            rows = []
            for text in batch["text"]:
                ids = pairs.encode(text.as_py() or "")
                listed = ",".join(map(names.__getitem__, ids)).encode()
                rows.append((len(ids), hashlib.sha256(listed).hexdigest(),
                             hashlib.sha256(pairs.decode(ids)).hexdigest()))
            counts, listed, decoded = zip(*rows) if rows else ((), (), ())
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_tokens": pa.array(counts, pa.int64()),
                                   "ids_sha256": pa.array(listed, pa.string()),
                                   "decoded_sha256": pa.array(decoded, pa.string())})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def multilingual_ranks(tokenizer_dir: str | None = None) -> str:
    """Path of the multilingual rank file; the folder defaults to the one that TOKENIZER_DIR names."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def encode_corpus(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """doc_id and ids of every document under the multilingual vocabulary."""
    return encode_documents(docs, multilingual_ranks(tokenizer_dir))


def token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of every document under the multilingual vocabulary."""
    return round_trip(read_table(spark, data_dir, "documents"), multilingual_ranks(tokenizer_dir))
