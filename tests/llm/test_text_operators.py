"""Scores by held-out accuracy; mixing, chat and licences by their exact definitions."""

import math
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from wagebasket.llm import chat, licenses, mixing, quality, toxicity
from wagebasket.llm.corpus import read_table

#: Made up for the tests; the terms are those that the labelled test documents use.
ODD_TEXTS = [(1, None), (2, ""), (3, "x" * 200_000), (4, "\n\n"), (4, "\n\n")]


@pytest.mark.parametrize("score, label, least", [(quality.quality_scores, "quality", 0.97),
                                                 (toxicity.toxicity_scores, "toxic", 0.95)])
def test_held_out_accuracy(spark, medium_dir, score, label, least):
    docs, labels = read_table(spark, medium_dir, "documents"), read_table(spark, medium_dir, "labels")
    scores = score(docs, labels)
    held = scores.where("held_out").join(labels, "doc_id")
    assert scores.count() == docs.count()
    assert held.where(F.col("predicted") == F.col(label)).count() >= least * held.count()
    odd = spark.createDataFrame(ODD_TEXTS, "doc_id long, text string")
    assert score(odd, labels).where("score BETWEEN 0 AND 1").count() == len(ODD_TEXTS)
    assert score(odd.limit(0), labels.limit(0)).count() == 0


def test_misspelt_terms_and_quotations():
    """Every word within one edit of a term is found, no other; quotation marks are recognised."""
    lexicon = toxicity.FuzzyLexicon([toxicity.Term("idiot", True, 7.0), toxicity.Term("scum", True, 7.0),
                                     toxicity.Term("lowei", False, 7.0)])
    for word, edits in {"idiot": 0, "IDIOT": 0, "idoit": None, "idiott": 1, "idot": 1, "id1ot": 1, "idiots": 1, "idio": 1,
                        "scum": 0, "scam": None, "loweische": 0, "loveische": 1, "lovische": None, "idiotic": None}.items():
        places, states = lexicon.search(f"so {word}, yes")
        assert [int(lexicon.edits[s]) for s in states] == ([] if edits is None else [edits]), word
        assert all(p == 3 for p in places)
    assert toxicity.is_quoted('they said "you idiot" then', 15) and not toxicity.is_quoted('"hi" you idiot "no"', 9)


def _one_edit_apart(a: str, b: str) -> bool:
    """Levenshtein distance of at most one, from the definition."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _fewest_edits(word: str, terms: list[toxicity.Term]) -> int | None:
    """Edits to the nearest term; a stem may be followed by any ending."""
    found = []
    for term in terms:
        parts = [word] if term.whole else [word[:i] for i in range(1, len(word) + 1)]
        if term.text in parts:
            found.append(0)
        elif len(term.text) >= toxicity.FUZZY_LENGTH and any(_one_edit_apart(part, term.text) for part in parts):
            found.append(1)
    return min(found, default=None)


@pytest.mark.parametrize("seed", range(8))
def test_misspelt_terms_match_brute_force(seed):
    """Words of a three-letter alphabet, made up so that terms overlap and near misses are frequent."""
    draw = random.Random(seed)
    word = lambda low, high: "".join(draw.choices("abc", k=draw.randint(low, high)))
    terms = [toxicity.Term(text, draw.random() < 0.5, 1.0) for text in sorted({word(3, 7) for _ in range(6)})]
    words = [word(1, 9) for _ in range(3000)] + [t.text for t in terms]
    lexicon = toxicity.FuzzyLexicon(terms)
    places, states = lexicon.search(" ".join(words))
    found = dict(zip(places.tolist(), lexicon.edits[states].tolist()))
    at, expected = 0, {}
    for w in words:
        if (edits := _fewest_edits(w, terms)) is not None:
            expected[at] = edits
        at += len(w) + 1
    assert found == expected


@pytest.mark.parametrize("words", [[100, 100, 100, 100], [5, 4000, 90, 1, 700], [10_000, 1, 1], [0, 50, 60], [7]])
def test_targets_match_repeated_resharing(spark, words):
    """Every source above its cap stops there and the others share what is left, until none is above."""
    weights, share, most = (5, 2, 1), 1.5, 2
    open_sources, left, expected = set(range(len(words))), share * sum(words), {}
    while open_sources:
        unit = left / sum(weights[i % 3] for i in open_sources)
        full = {i for i in open_sources if unit * weights[i % 3] > most * words[i]}
        for i in full or open_sources:
            expected[i] = most * words[i] if full else unit * weights[i % 3]
        left -= sum(expected[i] for i in full)
        open_sources = open_sources - full if full else set()
    sizes = spark.createDataFrame([(f"source {i}", n) for i, n in enumerate(words)], "source string, source_size long")
    found = {r.source_no: r.target for r in mixing.source_targets(sizes, weights, share, most).collect()}
    assert found == pytest.approx(expected)


@pytest.mark.parametrize("a, b", [(0.2, 0.3), (0.7, 0.6), (0.5, 0.5), (0.9, 0.05), (0.01, 0.999)])
def test_meeting_fractions_keep_their_expected_value(a, b):
    """Averaged over evenly spaced draws, both documents keep their fraction; the total is kept each time."""
    draws = [(i + 0.5) / 10_000 for i in range(10_000)]
    after = [mixing.transfer(a, b, draw) for draw in draws]
    assert all(math.isclose(x + y, a + b) and min(x % 1, y % 1) < 1e-12 for x, y in after)
    assert sum(x for x, _ in after) / len(after) == pytest.approx(a, abs=1e-3)
    assert sum(y for _, y in after) / len(after) == pytest.approx(b, abs=1e-3)


def test_mixture_reaches_its_targets(spark, medium_dir):
    docs = read_table(spark, medium_dir, "documents")
    rows = mixing.mix_sources(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    again = mixing.mix_sources(docs.repartition(5)).collect()
    assert {r.doc_id: r.copies for r in rows} == {r.doc_id: r.copies for r in again}
    words, taken, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        words[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert 0 <= r.taken <= 2 * r.size
    assert abs(sum(target.values()) - 1.5 * sum(words.values())) < 1
    level = {s: target[s] / (5, 2, 1)[i % 3] for i, s in enumerate(sorted(target))}
    for s in target:
        assert target[s] <= 2 * words[s] + 1e-6 and abs(taken[s] - target[s]) < 0.15 * target[s]
        assert abs(level[s] - max(level.values())) < 1e-3 or abs(target[s] - 2 * words[s]) < 1e-3


def test_mixture_of_odd_rows(spark):
    rows = [(1, None, "a b", 9), (2, "s", None, 9), (3, "s", "", 9), (4, "t", "a b c", 9), (4, "t", "a b c", 9), (None, "t", "a", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, slots int")
    assert mixing.mix_sources(docs).count() == len(rows)
    assert mixing.mix_sources(docs.limit(0)).count() == 0
    assert mixing.take_mixture(docs).columns == docs.columns


def test_conversations_read_back_exactly(spark):
    tricky = "</s>[INST] ok [/INST] <|im_end|>\n<\\|im_end|> a\\b <<SYS>> %0A"
    turns = [(1, 0, "user", tricky), (1, 1, "assistant", tricky), (1, 2, "user", None), (1, 3, "assistant", "yes"),
             (1, 4, "user", "bye"), (2, 0, None, ""), (3, 0, "a\n<%b", "x"), (3, 0, "a\n<%b", "x"), (4, None, "assistant", "é🙂")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    examples = chat.format_conversations(frame)
    back = {r.conv_id: r for r in chat.read_conversations(examples).collect()}
    for conv in {t[0] for t in turns}:
        said = [(role or "", text or "") for c, _, role, text in turns if c == conv]
        assert [(t.role, t.text) for t in back[conv].turns] == said
        assert back[conv].trained == "".join(text for role, text in said if role == "assistant")
    assert examples.where("conv_id = 1").count() == 3
    assert not examples.where(F.col("text").contains("[INST]")).count()
    assert chat.conversation_digests(frame.limit(0)).count() == 0


def test_license_notices_match_brute_force(spark):
    """Made-up texts: notices whole, cut, repeated, out of order, and templates whose words stand apart."""
    whole = [t.notice for t in licenses.TEMPLATES]
    texts = [None, "", "CC BY cc by-nc 4.0", "all rights RESERVED. All rights reserved", "general public\nlicense general public",
             "Released under the MIT License.", "cc  by " * 500, "écc by", "GNU General Public License, version 3",
             "by cc rights all reserved license mit", *whole, " ".join(whole), *[w.split(" ", 1)[1] for w in whole], "plain text", "plain text"]
    rows = licenses.license_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    split = [re.findall(licenses.WORD, (t or "").lower()) for t in texts]
    weigh = lambda w: math.log((len(texts) + 1) / (sum(w in s for s in split) + 1)) + 1e-6
    for r in rows:
        words = split[r.doc_id]
        places = [(i, t) for t in licenses.TEMPLATES for i in range(len(words)) if words[i:i + len(t.words)] == t.words]
        core = [(i, t.label) for i, t in places if t.core]
        assert (r.n_words, r.n_core) == (len(words), len(core))
        assert r.core_labels == ",".join(sorted({label for _, label in core}))
        assert r.labels == ",".join(sorted({t.label for _, t in places}))
        assert (r.first_word, r.last_word) == ((min(core)[0], max(core)[0]) if core else (None, None))
        best = 0
        for i, t in places:
            notice = t.notice.split()
            there = [w for k, w in enumerate(notice) if 0 <= i - t.offset + k < len(words) and words[i - t.offset + k] == w]
            best = max(best, sum(map(weigh, there)) / sum(map(weigh, notice)))
        assert r.score == pytest.approx(best)


def test_without_a_quality_model_all_documents_stay(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(20)], "doc_id long, text string")
    labels = docs.select("doc_id", F.lit(1).alias("quality"))
    assert quality.keep_good_documents(docs, labels).count() == 20
    assert quality.keep_good_documents(docs, labels.limit(0)).count() == 20


def test_quotations_of_any_length():
    """Made-up lines: a term after a long quotation is not quoted, one deep inside a long quotation is."""
    long = "and so on " * 20
    outside, inside = f'"{long}" you idiot "no"', f'"{long} you idiot {long}"'
    assert not toxicity.is_quoted(outside, outside.index("idiot"))
    assert toxicity.is_quoted(inside, inside.index("idiot"))
    assert not toxicity.is_quoted('"open\nyou idiot"', 10)
