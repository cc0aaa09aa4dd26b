"""Byte-pair encoding and token files against the tokeniser libraries; exact round trips."""

import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from wagebasket.llm import bpe, token_files

FOLDER = os.environ.get("TOKENIZER_DIR")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names the vocabulary files")
#: Made up to be hard to split: runs of white space, odd separators, special-token text, one endless word.
TEXTS = [None, "", " ", "  ", "a", " a", "a ", "a  b", "a \n b\n\n c", "it's 12,345 o'clock", "　x   y", "naïve café 日本語 🙂",
         "end <|endoftext|>  <|endoftext|>", "x" * 3000, "ab" * 2000 + " " * 50 + "!", "word, word. word,\nword " * 300, "\x1c a\x85 b"]


def test_encoding_matches_tiktoken(spark):
    path = bpe.multilingual_ranks()
    library = tiktoken.Encoding("ranks", pat_str=bpe.PATTERN, mergeable_ranks=bpe.load(path).ranks, special_tokens={})
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    got = {r.doc_id: r.ids for r in bpe.encode_documents(docs, path).collect()}
    for i, text in enumerate(TEXTS):
        assert got[i] == library.encode_ordinary(text or ""), text
        assert bpe.load(path).decode(got[i]) == (text or "").encode()
    assert bpe.encode_documents(docs.limit(0), path).count() == 0


def test_token_files_round_trip(spark, tmp_path):
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    docs = spark.createDataFrame([(3 * i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, part int")
    token_files.write_token_files(docs, str(tmp_path / "t"), path, end_id=2, part_tokens=1000)
    rows = token_files.token_positions(token_files.read_token_files(spark, str(tmp_path / "t"))).orderBy("doc_id").collect()
    library, start = Tokenizer.from_file(path), 0
    assert len(rows) == len(TEXTS)
    for row, text in zip(rows, TEXTS):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes())), text
        start += len(ids)


def test_repeated_ids_have_one_order(spark, tmp_path):
    docs = spark.createDataFrame([(i % 3 if i % 4 else None, f"text {i % 5} " * (i % 5)) for i in range(60)], "doc_id long, text string")
    places = []
    for n in (1, 7):
        token_files.write_token_files(docs.repartition(n), str(tmp_path / str(n)), os.path.join(FOLDER, "byte_bpe_50k.json"), 2, 50)
        rows = token_files.token_positions(token_files.read_token_files(spark, str(tmp_path / str(n)))).collect()
        places.append(sorted(tuple(r)[1:] + (r.doc_id is None, r.doc_id or 0) for r in rows))
    assert places[0] == places[1] and len({p[0] for p in places[0]}) == 60


@pytest.mark.parametrize("counts", [[7], [1, 1], [1, 1, 2, 4, 8, 16, 32, 64, 128, 256], [5] * 100, list(range(1, 3000))])
def test_codes_are_limited_and_decodable(counts):
    rng = np.random.default_rng(1)
    lengths = token_files.code_lengths(np.array(counts), 12)
    assert lengths.max() <= 12 and (2.0 ** -lengths).sum() <= 1
    code = token_files.Code(np.arange(len(counts)) * 2, lengths)
    docs = [rng.integers(0, len(counts), n) * 2 for n in (1, 1024, 1025, 0, 5000)]
    payloads, marks = code.encode(docs)
    back = token_files.decode(payloads, marks, np.array([len(d) for d in docs]), code)
    assert all((a == b).all() and len(a) == len(b) for a, b in zip(docs, back))


def test_words_with_signs_have_the_ids_of_the_whole_text():
    """Texts invented from odd pieces: signs after letters, contractions, marks, other spaces."""
    words = token_files.WordTokenizer(os.path.join(FOLDER, "byte_bpe_50k.json"))
    pieces = ["the", "don't", "'s", ".", ",%", "***", "\u00e9.", "e\u0301.", "2.5", "a1.", "a_b.", "\n", " b.", "漢。",
              "<|endoftext|>", "Ġa.", "²!", " ", "  "]
    draw = random.Random(5)
    texts = ["".join(draw.choice(pieces) + draw.choice(["", " "]) for _ in range(draw.randrange(30))) for _ in range(2000)]
    whole = words.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [ids.tolist() for ids in words.encode(texts)] == [e.ids for e in whole]
