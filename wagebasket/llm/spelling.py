"""Group spelling variants: words one edit apart, found through a reduced alphabet.

The words of a corpus are counted first. Every letter is then hashed to one of a
few symbols, which shortens the list of possible edits: a word's full one-edit
neighbourhood over the few symbols (itself, every deletion, replacement and
insertion) holds the reduced form of every word that is one edit away from it.
The neighbourhoods are joined with the reduced vocabulary, and each pair is
verified on the original words.

Reduced words travel as 64-bit hashes. Two of them colliding only adds a pair
that the verification rejects. The number of symbols grows slowly with the
vocabulary, so that a word meets about as few strangers in a large one; it has no
effect on the result.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagebasket.llm.corpus import read_table
from wagebasket.sources.tables import materialize

#: Runs of a-z and of the letters from U+00C0 to U+00FF, in UTF-8.
LETTERS = re.compile(rb"(?:[a-z]+|\xc3[\x80-\xbf])+")
COUNTED_WORDS = 500_000
BASE = np.uint64(0x9E3779B97F4A7C15)


def misspelt(word: bytes, number: int) -> bytes:
    """``word`` without its code point ``number`` modulo its length."""
    letters = word.decode()
    at = number % len(letters)
    return (letters[:at] + letters[at + 1:]).encode()


def corpus_words(docs: DataFrame, typo_every: int | None = None) -> DataFrame:
    """word and n (occurrences) of all words of all whole texts, A-Z lower-cased.

    ``typo_every`` plants misspellings for testing a speller: an occurrence whose
    CRC-32 of "doc_id:word" it divides loses one letter (a null id counts as
    empty). Null texts have no words. Tasks count before anything is shuffled and
    pass their counts on whenever they hold COUNTED_WORDS different words.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            words = pa.array(list(counts), pa.binary()).cast(pa.string())
            return pa.record_batch({"word": words, "n": pa.array(list(counts.values()), pa.int64())})

        counts: Counter[bytes] = Counter()
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                words = LETTERS.findall((text.as_py() or "").encode().lower())
                if typo_every and words:
                    start = zlib.crc32(b"%s:" % ("" if doc_id is None else str(doc_id)).encode())
                    numbers = np.fromiter(map(zlib.crc32, words, repeat(start)), np.int64, len(words))
                    for i in np.flatnonzero(numbers % typo_every == 0).tolist():
                        words[i] = misspelt(words[i], int(numbers[i]))
                counts.update(words)
                if len(counts) >= COUNTED_WORDS:
                    yield counted()
                    counts.clear()
        yield counted()

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(count, "word string, n long") \
        .groupBy("word").agg(F.sum("n").alias("n")).where("word <> ''")


def reduced_codes(words: list[str], symbols: int) -> np.ndarray:
    """One hash per word of its letters reduced to ``symbols`` symbols."""
    return np.array([codes[0] for codes in _neighbourhoods(words, symbols, edits=False)], np.uint64)


def edit_codes(words: list[str], symbols: int) -> list[np.ndarray]:
    """The distinct hashes of each reduced word and of all reduced words one edit away from it."""
    return _neighbourhoods(words, symbols, edits=True)


def _neighbourhoods(words: list[str], symbols: int, edits: bool) -> list[np.ndarray]:
    out: list[np.ndarray] = [np.zeros(0, np.uint64)] * len(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    every = np.arange(1, symbols + 1, dtype=np.uint64)
    for size in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == size)
        letters = np.frombuffer("".join(words[i] for i in rows).encode("utf-32-le"), "<u4").reshape(len(rows), size)
        symbol = letters.astype(np.uint64) % np.uint64(symbols) + np.uint64(1)
        power = np.concatenate([[np.uint64(1)], np.full(size, BASE)]).cumprod(dtype=np.uint64)
        # head[:, i] hashes the first i symbols, tail[:, i] those from i on.
        head, tail = np.zeros((2, len(rows), size + 1), np.uint64)
        for i in range(size):
            head[:, i + 1] = head[:, i] * BASE + symbol[:, i]
            tail[:, size - 1 - i] = tail[:, size - i] + symbol[:, size - 1 - i] * power[i]
        codes = [head[:, size:]]
        if edits:
            left = power[size - 1::-1] if size else power[:0]
            codes.append(head[:, :size] * left + tail[:, 1:])
            swapped = (head[:, :size, None] * BASE + every) * left[:, None] + tail[:, 1:, None]
            longer = (head[:, :, None] * BASE + every) * power[::-1, None] + tail[:, :, None]
            codes += [swapped.reshape(len(rows), -1), longer.reshape(len(rows), -1)]
        table = np.sort(np.concatenate(codes, axis=1), axis=1)
        fresh = np.concatenate([np.ones((len(rows), 1), bool), table[:, 1:] != table[:, :-1]], axis=1)
        for i, found in zip(rows.tolist(), np.split(table[fresh], np.cumsum(fresh.sum(axis=1))[:-1])):
            out[i] = found
    return out


def near_words(vocabulary: DataFrame) -> DataFrame:
    """All pairs (word, near, near_n) of words exactly one edit apart, in both directions.

    ``vocabulary`` is a stored table of distinct words and their counts n.
    """
    symbols = max(4, int(np.ceil(max(vocabulary.count(), 1) ** (1 / 7))))

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = reduced_codes(batch["word"].to_pylist(), symbols)
            yield pa.record_batch({"near": batch["word"], "near_n": batch["n"], "code": pa.array(codes.view(np.int64))})

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                codes = edit_codes(part["word"].to_pylist(), symbols)
                ends = np.cumsum([0] + [len(c) for c in codes]).astype(np.int32)
                yield pa.record_batch({"word": part["word"], "codes": pa.ListArray.from_arrays(
                    pa.array(ends), pa.array(np.concatenate(codes).view(np.int64)))})

    reduced = materialize(vocabulary.select("word", "n").mapInArrow(reduce, "near string, near_n long, code long"),
                          "reduced-words")
    edited = vocabulary.select("word").mapInArrow(edit, "word string, codes array<long>") \
        .select("word", F.explode("codes").alias("code"))
    # Spark takes the edits to be about as small as the words they are made from and would broadcast them.
    return edited.join(reduced.hint("merge"), "code").where(F.levenshtein("word", "near", 1) == 1) \
        .select("word", "near", "near_n")


def follow_forms(forms: DataFrame) -> DataFrame:
    """word and root of every row of ``forms`` (word, form): the last word that its forms lead to.

    Every step doubles the way already gone. Forms must not lead in a circle.
    """
    roots = materialize(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = materialize(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                       F.col("next").isNotNull().alias("moved")), "word-roots")
        if further.where("moved").isEmpty():
            return further.select("word", "root")
        roots = further.select("word", "root")


def spelling_groups(words: DataFrame, min_letters: int = 6, min_count: int = 5, dominance: int = 5) -> DataFrame:
    """Lead every word to the form that it is probably a variant of.

    ``words`` holds distinct words and their counts n. Words of at least
    ``min_letters`` code points and ``min_count`` occurrences take part. A word's
    form is its near word with the largest count (of equals the first in code
    point order) if that count is at least ``dominance`` (over 1) times its own.
    Returns word, form, root (where the forms end; the word itself without a
    form), n, n_near and form_n. No words give no rows.
    """
    vocabulary = materialize(words.where((F.char_length("word") >= min_letters) & (F.col("n") >= min_count)), "vocabulary")
    best = near_words(vocabulary).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    is_form = -F.col("best.less") >= dominance * F.col("n")
    rows = materialize(vocabulary.join(materialize(best, "near-words"), "word", "left").select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, -F.col("best.less")).alias("form_n")), "word-forms")
    return rows.join(follow_forms(rows.where("form IS NOT NULL")), "word", "left") \
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(spark: SparkSession, data_dir: str, typo_every: int = 199) -> DataFrame:
    """Spelling groups of all documents' words, with one letter in ``typo_every`` words left out to be found again."""
    return spelling_groups(corpus_words(read_table(spark, data_dir, "documents"), typo_every))
