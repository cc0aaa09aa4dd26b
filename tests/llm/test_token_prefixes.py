"""Token counts of every prefix against the tokeniser library encoding each prefix anew."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from wagebasket.llm import token_prefixes

FOLDER = os.environ.get("TOKENIZER_DIR")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names the vocabulary files")


@pytest.fixture(scope="module")
def path():
    return os.path.join(FOLDER, "byte_bpe_50k.json")


def library_counts(path, texts):
    return [len(e.ids) for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]


def test_every_prefix_has_the_count_of_the_library(path):
    """Texts invented from pieces that are hard to cut: contractions, marks, runs of spaces, special tokens."""
    pieces = ["the", "don't", "'re", "'ll x", "'s", ".", ",%", "***", "é.", "é.", "2.5", "a_b.", "\n", " b.", "漢。",
              "<|endoftext|>", "Ġa.", " ", "  ", "\t", "internationalisation", "\U0001f642", "\x1c", "\x85", "xxxxxxxx", "'v", "--------"]
    draw, counter = random.Random(1), token_prefixes.load(path)
    for _ in range(300):
        text = "".join(draw.choice(pieces) + draw.choice(["", " "]) for _ in range(draw.randrange(1, 12)))
        assert np.cumsum(counter.steps(text)).tolist() == library_counts(path, [text[:i + 1] for i in range(len(text))]), text


def test_budgets_are_answered_without_encoding(spark, path):
    texts = [None, "", "one two three", "x" * 30_000, "word " * 50_000, " \n ", "word " * 50_000]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    prefixes = token_prefixes.token_prefixes(docs, path)
    want = sorted(zip(range(7), [len((t or "").encode()) for t in texts], library_counts(path, [t or "" for t in texts])))
    assert sorted((r.doc_id, r.n_bytes, r.n_tokens) for r in prefixes.collect()) == want
    for r in token_prefixes.longest_prefixes(prefixes, 10).collect():
        text = texts[r.doc_id] or ""
        assert library_counts(path, [text[:r.n_chars]])[0] <= 10
        assert r.n_chars == len(text) or library_counts(path, [text[:r.n_chars + 1]])[0] > 10
    for r in token_prefixes.prefix_tokens(prefixes, 100).collect():
        assert r.n_tokens == library_counts(path, [(texts[r.doc_id] or "")[:100]])[0]
    assert token_prefixes.token_prefixes(docs.limit(0), path).count() == 0
