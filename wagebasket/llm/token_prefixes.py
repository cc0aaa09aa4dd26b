"""Exact token counts of every prefix of a text, by dynamic programming.

How many tokens has a text, how much of it fits into a context window, what does
its first part cost? Truncating ids and truncating text are different things: a cut
changes how the rest is split into tokens. Here the count of *every* prefix is
computed in one pass and stored, so such questions never encode again.

The last token of a byte-pair encoding is the one token that ends there and could
stand beside the last token of the text before it. So the count of a prefix is one
more than the count of a shorter prefix, found among the tokens that end at that
place. Two tokens may stand side by side if undoing their merges, latest first,
never shows a pair that would have merged across the border earlier.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from operator import sub

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagebasket.llm.bpe import PATTERN
from wagebasket.llm.corpus import read_table, spaced_words

REMEMBERED_WORDS = 600_000
REMEMBERED_PAIRS = 1_000_000
REMEMBERED_SIGNS = 100_000
ROWS = 500
#: Three-letter contractions that the split pattern keeps whole; one letter earlier they are two pieces.
LONG_CONTRACTIONS = ("'re", "'ve", "'ll")


def _byte_letters() -> dict[str, int]:
    """The letter that vocabulary files of byte-level tokenisers write for each byte."""
    shown = [b for b in range(256) if chr(b).isprintable() and not chr(b).isspace() and b != 0xAD]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class _Words(dict):
    """Steps of words by word; beyond the limit they are worked out again each time."""

    def __init__(self, steps):
        self.steps = steps

    def __missing__(self, word: str) -> bytes:
        found = self.steps(" " + word)
        if len(self) < REMEMBERED_WORDS:
            self[word] = found
        return found


class PrefixCounter:
    """Token counts of prefixes under one vocabulary file of a byte-level tokeniser."""

    def __init__(self, path: str):
        import ahocorasick

        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        letters, vocabulary = _byte_letters(), settings["model"]["vocab"]
        self.special = sorted((t["content"] for t in settings["added_tokens"]), key=len, reverse=True)
        self.merged: dict[tuple[int, int], int] = {}
        self.halves: dict[int, tuple[int, int]] = {}
        for left, right in settings["model"]["merges"]:
            one, other, both = vocabulary[left], vocabulary[right], vocabulary[left + right]
            self.merged[one, other] = both
            self.halves.setdefault(both, (one, other))
        self.endings = ahocorasick.Automaton()
        for name, number in vocabulary.items():
            if len(name) == 1 or number in self.halves:
                self.endings.add_word("".join(chr(letters[c]) for c in name), (number, len(name)))
        self.endings.make_automaton()
        self.pattern, self.spaces = regex.compile(PATTERN), regex.compile(r"\s{2,}")
        self.split_spaces = regex.compile(r"\s+ (?=\S)")
        self.beside: dict[tuple[int, int], bool] = {}
        self.words = _Words(self._steps)
        self.signs: dict[str, list[int]] = {}

    def may_follow(self, one: int, other: int) -> bool:
        """Whether an encoding may hold token ``other`` right after token ``one``; later merges have larger ids."""
        latest = float("inf")
        while True:
            if self.merged.get((one, other), latest) < latest:
                return False
            left, right = self.halves.get(one), self.halves.get(other)
            if left is None and right is None:
                return True
            if right is None or (left is not None and one > other):
                one, latest = left[1], one
            else:
                # Of equal merges the left one comes first, so the border's would win against the one undone here.
                other, latest = right[0], other + 1

    def piece_counts(self, piece: str) -> list[int]:
        """Tokens of each prefix of one piece of the split pattern, by code point."""
        data = piece.encode()
        last, count, beside = [0] * (len(data) + 1), [0] * (len(data) + 1), self.beside
        for end, (token, size) in self.endings.iter(data.decode("latin-1")):
            end += 1
            if count[end]:
                continue
            start = end - size
            if start:
                pair = last[start], token
                fits = beside.get(pair)
                if fits is None:
                    if len(beside) >= REMEMBERED_PAIRS:
                        beside.clear()
                    fits = beside[pair] = self.may_follow(*pair)
                if not fits:
                    continue
            last[end], count[end] = token, count[start] + 1
        if len(data) == len(piece):
            return count[1:]
        return [count[i] for i in range(1, len(data) + 1) if i == len(data) or data[i] & 0xC0 != 0x80]

    def _steps(self, text: str) -> bytes:
        """How much each code point adds to the count, as 16-bit integers of this machine; for texts without special tokens."""
        counts: list[int] = []
        for piece in self.pattern.findall(text):
            found = self.signs.get(piece)
            if found is None:
                found = self.piece_counts(piece)
                if piece in LONG_CONTRACTIONS:
                    found[1] = 2
                if len(piece) <= 3 and len(self.signs) < REMEMBERED_SIGNS:
                    self.signs[piece] = found
            before = counts[-1] if counts else 0
            counts += [before + c for c in found]
        # Where white space ends a text it is one piece; inside a text its last character belongs to what follows.
        for run in self.spaces.finditer(text):
            start, end = run.span()
            before = counts[start - 1] if start else 0
            counts[start:end] = [before + c for c in self.piece_counts(run[0])]
        return array("h", map(sub, counts, chain((0,), counts))).tobytes()

    def _plain(self, text: str) -> np.ndarray:
        """Steps of a text without special tokens, word by word."""
        first, *rest = spaced_words(text)
        steps = np.frombuffer(b"".join([self._steps(first), *map(self.words.__getitem__, rest)]), np.int16)
        runs = list(self.split_spaces.finditer(text)) if rest else []
        if runs:
            steps = steps.copy()
            for run in runs:
                found = self.piece_counts(run[0])
                extra = found[-1] - found[-2] - 1
                steps[run.end() - 1] += extra
                steps[run.end()] -= extra
        return steps

    def steps(self, text: str) -> np.ndarray:
        """How much each code point of any text adds to the token count; their running sum counts each prefix.

        A special token's text counts as ordinary until its last character makes it one token.
        """
        if not any(s in text for s in self.special):
            return self._plain(text)
        out, at = [], 0
        for found in regex.finditer("|".join(map(regex.escape, self.special)), text):
            steps = self._plain(text[at:found.end() - 1])
            tokens_before = int(steps[:found.start() - at].sum())
            out += [steps, [tokens_before + 1 - int(steps.sum())]]
            at = found.end()
        return np.concatenate([*out, self._plain(text[at:])]).astype(np.int16)


@lru_cache(maxsize=2)
def load(path: str) -> PrefixCounter:
    """The counter of a vocabulary file, kept per Python process."""
    return PrefixCounter(path)


def token_prefixes(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and steps of every whole text.

    ``steps`` holds one little-endian 16-bit integer per code point: what it adds to
    the token count of the text so far. It compresses to a fraction of the text;
    :func:`longest_prefixes` and :func:`prefix_tokens` answer questions from it. A
    null text counts as empty: no bytes, tokens or steps. ``tokenizer_path`` must
    name the vocabulary file on every machine.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = load(tokenizer_path)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                steps = [counter.steps(t or "") for t in part["text"].to_pylist()]
                yield pa.record_batch({
                    "doc_id": part["doc_id"], "n_bytes": pc.binary_length(part["text"]).fill_null(0).cast(pa.int64()),
                    "n_tokens": pa.array([int(s.sum()) for s in steps], pa.int64()),
                    "steps": pa.array([s.astype("<i2").tobytes() for s in steps], pa.binary())})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .mapInArrow(run, "doc_id long, n_bytes long, n_tokens long, steps binary")


def longest_prefixes(prefixes: DataFrame, max_tokens: int) -> DataFrame:
    """doc_id and n_chars: code points of the longest prefix with at most ``max_tokens`` tokens when encoded by itself."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fits = [np.flatnonzero(np.cumsum(np.frombuffer(s, "<i2"), dtype=np.int64) <= max_tokens)
                    for s in batch["steps"].to_pylist()]
            yield pa.record_batch({"doc_id": batch["doc_id"],
                                   "n_chars": pa.array([int(f[-1]) + 1 if len(f) else 0 for f in fits], pa.int64())})

    return prefixes.select("doc_id", "steps").mapInArrow(run, "doc_id long, n_chars long")


def prefix_tokens(prefixes: DataFrame, n_chars: int) -> DataFrame:
    """doc_id and n_tokens of each text's first ``n_chars`` code points (of the whole text where it is shorter)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = [int(np.frombuffer(s, "<i2")[:n_chars].sum()) for s in batch["steps"].to_pylist()]
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_tokens": pa.array(tokens, pa.int64())})

    return prefixes.select("doc_id", "steps").mapInArrow(run, "doc_id long, n_tokens long")


def token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a window of ``limit`` tokens.

    ``tokenizer_dir`` defaults to the folder that TOKENIZER_DIR names.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_prefixes(read_table(spark, data_dir, "documents"), path) \
        .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
