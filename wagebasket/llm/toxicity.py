"""Toxicity by a lexicon that tolerates misspellings, weighed by context.

The lexicon is learned from labelled documents: words and word stems that occur
in toxic documents and practically never elsewhere. Its trie is intersected with
the Levenshtein automaton of one edit, which gives one deterministic automaton
that accepts every term and every near miss. All words of a batch of texts run
through it side by side. The surroundings of each hit decide how much it counts:
a term inside quotation marks is reported speech, terms close together are abuse.
A small logistic model, held near sensible starting weights, joins these counts.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagebasket.llm.corpus import fold, labelled_sample, read_table
from wagebasket.sources.tables import materialize

STEM_LENGTHS = range(3, 13)
FUZZY_LENGTH = 5
WINDOW = 80
CHUNK_CHARS = 1_000_000
QUOTES = {'"': '"', "“": "”", "„": "“", "«": "»", "‹": "›", "‘": "’"}
#: Weights before any label is seen, for log(1 + summed term weights) of: exact terms, misspelt terms, exact and
#: misspelt terms in quotation marks; then log(1 + terms close to another); last the bias.
PRIOR = np.array([4.0, 3.5, 0.5, 0.3, 0.5, -8.5])


@dataclass(frozen=True)
class Term:
    """A lexicon entry: a whole word, or a stem that any ending may follow, and its log odds of toxicity."""
    text: str
    whole: bool
    weight: float


def learn_lexicon(docs: DataFrame, sample: DataFrame, max_terms: int = 5000) -> list[Term]:
    """The ``max_terms`` strongest terms of toxic documents, from a bounded sample of doc_id and label.

    Counts the documents of each class that hold a word, then sums the counts by
    the words' beginnings. A beginning enters the lexicon when toxic documents
    hold it ten times as often as clean ones, and more often than chance explains.
    """
    words = docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(sample), "doc_id") \
        .select("label", F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("word")) \
        .where("length(word) >= 3").groupBy("word") \
        .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    words = materialize(words, "labelled-words")
    size = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    if not size.get(0) or not size.get(1):
        return []
    share = size[1] / (size[0] + size[1])
    least = max(3, math.ceil((math.log(words.count() + 1) + 3) / -math.log(share)))
    odds = F.log((F.col("toxic") + 0.5) / size[1]) - F.log((F.col("clean") + 0.5) / size[0])
    stems = words.select("*", F.explode(F.array(*[F.lit(k) for k in STEM_LENGTHS])).alias("k")) \
        .where("length(word) >= k").groupBy(F.expr("substring(word, 1, k)").alias("stem")) \
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"),
             F.sum(F.when(F.length("word") == F.col("k"), F.col("toxic")).otherwise(0)).alias("whole")) \
        .withColumn("weight", odds).where((F.col("toxic") >= least) & (F.col("weight") > math.log(10)))
    terms = sorted(choose_terms({r["stem"]: r for r in stems.collect()}), key=lambda t: -t.weight)[:max_terms]
    return sorted(terms, key=lambda t: t.text)


def choose_terms(found: dict) -> list[Term]:
    """From toxic beginnings of all lengths, those that say most.

    Starts from the shortest and follows its main continuations while these
    together tell the classes apart as well as it does.
    """
    continuations = defaultdict(list)
    for stem in found:
        continuations[stem[:-1]].append(stem)
    said = lambda stem: found[stem]["toxic"] * found[stem]["weight"]
    terms, open_stems = [], [s for s in found if s[:-1] not in found]
    while open_stems:
        stem = open_stems.pop()
        main = [s for s in continuations[stem] if found[s]["toxic"] >= 0.15 * found[stem]["toxic"]]
        if sum(map(said, main)) >= 0.95 * said(stem):
            open_stems += main
        else:
            terms.append(Term(stem, found[stem]["whole"] >= 0.9 * found[stem]["toxic"], found[stem]["weight"]))
    return sorted(terms, key=lambda t: t.text)


class FuzzyLexicon:
    """The lexicon trie intersected with the one-edit Levenshtein automaton, as a transition table.

    A state is a set of (trie node, edits so far); a stem that was reached
    stays in the state as (-node, edits), since any ending may follow it. Terms
    of fewer than FUZZY_LENGTH letters match only as they are spelt: with one
    edit they would match too many ordinary words.
    """

    def __init__(self, terms: list[Term]):
        letters = sorted({c for term in terms for c in term.text})
        self.classes = {c: i + 2 for i, c in enumerate(letters)}  # 0 ends a word, 1 is any other letter or digit
        self.nodes: list[dict[int, int]] = [{}]
        self.ends: dict[int, Term] = {}
        for term in terms:
            node = 0
            for c in term.text:
                if self.classes[c] not in self.nodes[node]:
                    self.nodes[node][self.classes[c]] = len(self.nodes)
                    self.nodes.append({})
                node = self.nodes[node][self.classes[c]]
            self.ends[node] = term
        self._determinise(len(letters) + 2)

    def _accepts(self, node: int, edits: int) -> bool:
        return node in self.ends and (edits == 0 or len(self.ends[node].text) >= FUZZY_LENGTH)

    def _close(self, reached: dict[int, int]) -> frozenset:
        """Let the text miss a letter, note stems that are complete, and drop what can't become a better match."""
        for node, edits in list(reached.items()):
            if node >= 0 and edits == 0:
                for child in self.nodes[node].values():
                    reached.setdefault(child, 1)
        stems = [(edits, -abs(node)) for node, edits in reached.items()
                 if node < 0 or self._accepts(node, edits) and not self.ends[node].whole]
        if not stems:
            return frozenset(reached.items())
        edits, stem = min(stems)
        return frozenset({(stem, edits)} | {(n, e) for n, e in reached.items() if n >= 0 and e < edits})

    def _step(self, state: frozenset, letter: int) -> frozenset:
        after: dict[int, int] = {}
        for node, edits in state:
            if node < 0:
                after[node] = edits
                continue
            if letter in self.nodes[node]:
                child = self.nodes[node][letter]
                after[child] = min(edits, after.get(child, edits))
            if edits == 0:
                for child in (node, *self.nodes[node].values()):
                    after.setdefault(child, 1)
        return self._close(after)

    def _determinise(self, width: int) -> None:
        start = self._close({0: 0})
        numbers, order, rows = {frozenset(): 0, start: 1}, [frozenset(), start], []
        for state in order:
            row = [0]
            for letter in range(1, width):
                after = self._step(state, letter)
                if after not in numbers:
                    numbers[after] = len(order)
                    order.append(after)
                row.append(numbers[after])
            rows.append(row)
        self.table = np.array(rows, np.int32)
        best = [min(((e, -self.ends[abs(n)].weight) for n, e in s if self._accepts(abs(n), e)), default=(-1, 0.0))
                for s in order]
        self.edits = np.array([e for e, _ in best], np.int8)
        self.weight = np.array([-w for _, w in best])
        self.final = (self.table[:, 1:] == np.arange(len(rows))[:, None]).all(axis=1)
        self.codes = np.zeros(65536, np.uint8)
        for point in range(65536):
            if chr(point).isalnum():
                self.codes[point] = self.classes.get(chr(point).lower(), 1)

    def search(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Start positions of all words of ``text`` that match a term, and the automaton states they end in."""
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        letters = np.concatenate([[np.uint8(0)], self.codes[np.minimum(points, 65535)], [np.uint8(0)]])
        starts = np.flatnonzero((letters[1:] != 0) & (letters[:-1] == 0)) + 1
        at, state, begun = starts, np.ones(len(starts), np.int32), starts
        hits, ends = [starts[:0]], [state[:0]]
        while len(at):
            letter = letters[at]
            over = (letter == 0) | self.final[state]
            found = over & (self.edits[state] >= 0)
            hits.append(begun[found])
            ends.append(state[found])
            state = self.table[state, letter]
            alive = ~over & (state > 0)
            at, state, begun = at[alive] + 1, state[alive], begun[alive]
        places, ends = np.concatenate(hits) - 1, np.concatenate(ends)
        order = np.argsort(places)
        return places[order], ends[order]


@lru_cache(maxsize=1)
def quoted_stretches(text: str) -> list[tuple[list[int], list[int]]]:
    """Starts and ends of the stretches that each kind of quotation marks encloses within a line."""
    out = []
    for opening, closing in QUOTES.items():
        # a mark that its line never closes takes the rest of the line, so each character is read once
        found = re.finditer(f"{opening}[^{closing}\n]*(?:({closing})|\n|\\Z)", text)
        spans = [m.span() for m in found if m[1]]
        out.append(([a for a, _ in spans], [b for _, b in spans]))
    return out


def is_quoted(text: str, at: int) -> bool:
    """Does position ``at`` stand between quotation marks of its line?"""
    for starts, ends in quoted_stretches(text):
        k = bisect_left(starts, at) - 1
        if k >= 0 and at < ends[k]:
            return True
    return False


def evidence(texts: list[str], lexicon: FuzzyLexicon) -> np.ndarray:
    """What speaks for toxicity in each text: one column per weight of PRIOR."""
    out = np.zeros((len(texts), len(PRIOR)))
    bounds = np.cumsum([0] + [len(t) + 1 for t in texts])
    places, states = lexicon.search("\n".join(texts))
    owners = np.searchsorted(bounds, places, side="right") - 1
    last = (-1, 0)
    for i, place, state in zip(owners.tolist(), places.tolist(), states.tolist()):
        column = int(lexicon.edits[state] > 0) + 2 * is_quoted(texts[i], place - int(bounds[i]))
        out[i, column] += lexicon.weight[state]
        out[i, 4] += last[0] == i and place - last[1] <= WINDOW
        last = (i, place)
    out = np.log1p(out)
    out[:, -1] = 1
    return out


def _chunks(texts: list[str]) -> Iterator[list[str]]:
    chunk, size = [], 0
    for text in texts:
        chunk.append(text)
        size += len(text)
        if size >= CHUNK_CHARS:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def _evidence_of(batch: pa.RecordBatch, lexicon: FuzzyLexicon) -> np.ndarray:
    texts = [t or "" for t in batch["text"].to_pylist()]
    return np.concatenate([evidence(c, lexicon) for c in _chunks(texts)] or [np.zeros((0, len(PRIOR)))])


def fit_weights(rows: np.ndarray, labels: np.ndarray, strength: float = 1.0) -> np.ndarray:
    """Logistic weights by damped Newton steps, held near PRIOR; evidence that no labelled text shows keeps its prior."""
    def loss(w: np.ndarray) -> float:
        logits = rows @ w
        return np.logaddexp(0, logits).sum() - labels @ logits + strength / 2 * ((w - PRIOR) ** 2).sum()

    w = PRIOR.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ w, -30, 30)))
        grad = rows.T @ (p - labels) + strength * (w - PRIOR)
        hess = (rows * (p * (1 - p))[:, None]).T @ rows + strength * np.eye(len(w))
        step = np.linalg.solve(hess, grad)
        while loss(w - step) > loss(w) and np.abs(step).max() > 1e-6:
            step = step / 2
        w = w - step
        if np.abs(step).max() < 1e-6:
            break
    return w


FOLDS, HELD_OUT_FOLD = 5, 0


def toxicity_scores(docs: DataFrame, labels: DataFrame, train: Column | None = None,
                    max_per_class: int = 5000) -> DataFrame:
    """doc_id, held_out, score (0 to 1, higher: more toxic) and predicted (1 from 0.5) of every document.

    Lexicon and weights come from at most ``max_per_class`` labelled documents of
    each class outside the held-out fold. Whole texts are searched; null and
    empty texts have no evidence and score low. Without labels of both classes
    the lexicon is empty and every document scores alike.
    """
    held_out = fold("doc_id", FOLDS) == HELD_OUT_FOLD
    sample = materialize(labelled_sample(labels, "toxic", ~held_out if train is None else train, max_per_class),
                         "toxicity-sample")
    lexicon = FuzzyLexicon(learn_lexicon(docs, sample))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _evidence_of(batch, lexicon)
            yield pa.record_batch({"label": batch["label"], "rows": pa.array(list(rows), pa.list_(pa.float64()))})

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    seen = texts.join(F.broadcast(sample), "doc_id").select("label", "text") \
        .mapInArrow(collect, "label int, rows array<double>").toArrow()
    weights = PRIOR
    if seen.num_rows:
        weights = fit_weights(np.array(seen["rows"].to_pylist()), seen["label"].to_numpy().astype(float))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logits = np.clip(_evidence_of(batch, lexicon) @ weights, -30, 30)
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": pa.array(1 / (1 + np.exp(-logits)))})

    return texts.mapInArrow(score, "doc_id long, score double").select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, with the held-out fold marked."""
    return toxicity_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
