"""Spelling groups against a brute-force version, on small made-up words."""

import random
import re
import zlib
from collections import Counter

from wagebasket.llm import spelling
from wagebasket.sources.tables import materialize


def slow_words(docs, typo_every):
    counts = Counter()
    for doc_id, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            number = zlib.crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
            if number % typo_every == 0:
                word = word[:number % len(word)] + word[number % len(word) + 1:]
            if word:
                counts[word] += 1
    return counts


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def slow_groups(counts):
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    best = {w: min(near[w], key=lambda v: (-words[v], v)) for w in words if near[w]}
    form = {w: v for w, v in best.items() if words[v] >= 5 * words[w]}
    out = set()
    for w, n in words.items():
        root = w
        while root in form:
            root = form[root]
        out.add((w, form.get(w), root, n, len(near[w]), words[form[w]] if w in form else None))
    return out


def test_words_match_brute_force(spark):
    docs = [(1, "Café au lait, ÉCOLE école × a b 中文 don't"), (2, None), (2, ""), (None, "same same Same"),
            (3, "the cat " * 3000), (3, "the cat " * 3000)]
    got = spelling.corpus_words(spark.createDataFrame(docs, "doc_id long, text string"), 3).collect()
    assert {r.word: r.n for r in got} == slow_words(docs, 3)


def test_groups_match_brute_force(spark):
    """Invented words over few letters, so that many are one edit apart; chains of forms and ties included."""
    draw = random.Random(4)
    counts = {"".join(draw.choice("abé") for _ in range(draw.choice([5, 6, 7, 8]))): draw.choice([4, 5, 30, 150, 800, 4000])
              for _ in range(700)}
    counts |= {"colour": 50, "color": 5000, "colours": 50, "colourz": 50, "solitary": 9, "éééééx": 5}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    got = {tuple(r) for r in spelling.spelling_groups(words).collect()}
    assert got == slow_groups(counts)
    assert spelling.spelling_groups(words.limit(0)).count() == 0


def test_reduced_neighbourhoods_hold_every_near_word():
    for word, near in [("abcdef", "abcdf"), ("abcdef", "abcdefg"), ("abcdef", "xabcdef"), ("abcdef", "abzdef"), ("a", "")]:
        for symbols in (2, 5, 40):
            assert spelling.reduced_codes([near], symbols)[0] in spelling.edit_codes([word], symbols)[0]


def test_edits_are_never_broadcast(spark):
    """Every word has dozens of edits, so those of a vocabulary small enough to broadcast may be too many for it."""
    words = spark.createDataFrame([("colour", 50), ("color", 5000), ("solitary", 9)], "word string, n long")
    pairs = spelling.near_words(materialize(words, "vocabulary"))
    assert {tuple(r) for r in pairs.collect()} == {("colour", "color", 5000), ("color", "colour", 50)}
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()
