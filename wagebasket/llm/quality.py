"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages. Every passage of every text is encoded by its
make-up of characters and by how it repeats words; labels exist for documents
only. The model learns a passage representation, gated attention weights over a
document's passages, and a score of the weighted representation, all from the
document labels. Training runs on a bounded sample; scoring streams over all
texts in batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagebasket.llm.corpus import fold, labelled_sample, read_table
from wagebasket.sources.tables import materialize

PASSAGE_BYTES = 512
KINDS = 10


def _byte_kinds() -> bytes:
    """A kind for each byte: 0 other, 1 lower, 2 upper, 3 digit, 4 space, 5 line end, 6 stop, 7 non-ASCII, 8 mark, 9 bar."""
    kinds = bytearray(256)
    for b in range(256):
        c = chr(b)
        kinds[b] = (7 if b > 127 else 1 if c.islower() else 2 if c.isupper() else 3 if c.isdigit() else 4 if c in " \t"
                    else 5 if c in "\r\n" else 6 if c in ".,;:'\"?()-" else 8 if c == "!" else 9 if c in "|<>{}=/\\_" else 0)
    return bytes(kinds)


BYTE_KINDS = _byte_kinds()


def passages(text: str | None) -> np.ndarray:
    """Features of a text's passages, one row each; an empty text is one passage of zeros.

    Shares of character kinds, words per byte, and shares of words equal to one
    of the three words before them.
    """
    data = (text or "").encode("utf-8", "surrogatepass")
    if not data:
        return np.zeros((1, KINDS + 4), np.float32)
    count = -(-len(data) // PASSAGE_BYTES)
    kinds = np.frombuffer(data.translate(BYTE_KINDS).ljust(count * PASSAGE_BYTES, b"\xff"), np.uint8)
    length = np.full(count, PASSAGE_BYTES, np.float32)
    length[-1] = len(data) - (count - 1) * PASSAGE_BYTES
    out = np.zeros((count, KINDS + 4), np.float32)
    at = np.repeat(np.arange(count, dtype=np.int64) * 256, PASSAGE_BYTES)
    out[:, :KINDS] = np.bincount(at + kinds, minlength=count * 256).reshape(count, 256)[:, :KINDS] / length[:, None]
    words = data.split()
    if words:
        hashes = np.fromiter(map(hash, words), np.int64, len(words))
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        where = np.minimum(ends // PASSAGE_BYTES, count - 1)
        n_words = np.maximum(np.bincount(where, minlength=count), 1)
        out[:, KINDS] = n_words / length * 4
        for back in (1, 2, 3):
            same = where[back:][hashes[back:] == hashes[:-back]]
            out[:, KINDS + back] = np.bincount(same, minlength=count) / n_words
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionModel:
    """Passage encoder, gated attention and document score; plain arrays, so it travels with a task."""

    def __init__(self, features: int, hidden: int = 16, gates: int = 8, seed: int = 7):
        rng = np.random.default_rng(seed)
        scale = lambda *shape: rng.normal(0, shape[0] ** -0.5, shape)
        self.mean, self.spread = np.zeros(features), np.ones(features)
        self.weights = {"encode": scale(features, hidden), "shift": np.zeros(hidden), "tanh": scale(hidden, gates),
                        "gate": scale(hidden, gates), "attend": scale(gates, 1)[:, 0], "score": scale(hidden, 1)[:, 0],
                        "bias": np.zeros(1)}

    def _forward(self, rows: np.ndarray, starts: np.ndarray) -> tuple:
        w = self.weights
        x = (rows - self.mean) / self.spread
        h = np.tanh(x @ w["encode"] + w["shift"])
        t, g = np.tanh(h @ w["tanh"]), _sigmoid(h @ w["gate"])
        bag = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(rows))))
        e = np.exp((t * g) @ w["attend"])
        a = e / np.add.reduceat(e, starts)[bag]
        z = np.add.reduceat(h * a[:, None], starts)
        return x, h, t, g, bag, a, z, _sigmoid(z @ w["score"] + w["bias"])

    def predict(self, rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return self._forward(rows, starts)[-1]

    def fit(self, rows: np.ndarray, starts: np.ndarray, labels: np.ndarray, steps: int = 400, rate: float = 0.02,
            decay: float = 1e-4) -> "AttentionModel":
        """Adam on the mean log loss, both classes weighing the same."""
        self.mean, self.spread = rows.mean(axis=0), rows.std(axis=0) + 1e-3
        share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
        weight = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share)) / len(labels)
        w = self.weights
        first, second = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
        for step in range(1, steps + 1):
            x, h, t, g, bag, a, z, p = self._forward(rows, starts)
            d = (p - labels) * weight
            dz = (d[:, None] * w["score"])[bag]
            da = (h * dz).sum(axis=1)
            de = a * (da - np.add.reduceat(a * da, starts)[bag])
            dtg = de[:, None] * w["attend"]
            dt, dg = dtg * g * (1 - t * t), dtg * t * g * (1 - g)
            dh = (a[:, None] * dz + dt @ w["tanh"].T + dg @ w["gate"].T) * (1 - h * h)
            grads = {"encode": x.T @ dh, "shift": dh.sum(axis=0), "tanh": h.T @ dt, "gate": h.T @ dg,
                     "attend": (t * g).T @ de, "score": z.T @ d, "bias": d.sum(keepdims=True)}
            for k, grad in grads.items():
                grad = grad + decay * w[k]
                first[k] = 0.9 * first[k] + 0.1 * grad
                second[k] = 0.999 * second[k] + 0.001 * grad * grad
                w[k] = w[k] - rate * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
        return self


def train_quality_model(docs: DataFrame, labels: DataFrame, train: Column, label: str = "quality",
                        max_per_class: int = 3000, max_passages: int = 512) -> AttentionModel | None:
    """Fit the model on at most ``max_per_class`` labelled documents of each class for which ``train`` holds.

    The sample's passages are encoded by the executors; the driver receives only
    their features, of at most ``max_passages`` passages spread evenly over each
    document. Scoring reads all passages. Returns None where the labels don't hold both classes.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [passages(t.as_py()) for t in batch["text"]]
            rows = [f[np.linspace(0, len(f) - 1, min(len(f), max_passages)).astype(int)].tobytes() for f in found]
            yield pa.record_batch({"label": batch["label"], "rows": pa.array(rows, pa.binary())})

    sample = materialize(labelled_sample(labels, label, train, max_per_class), "quality-sample")
    bags = docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(sample), "doc_id") \
        .select("label", "text").mapInArrow(encode, "label int, rows binary").toArrow().sort_by(
            [("label", "ascending"), ("rows", "ascending")])
    truth = bags["label"].to_numpy().astype(float)
    if len(set(truth)) < 2:
        return None
    rows = [np.frombuffer(r.as_py(), np.float32).reshape(-1, KINDS + 4) for r in bags["rows"]]
    starts = np.cumsum([0] + [len(r) for r in rows[:-1]])
    return AttentionModel(KINDS + 4).fit(np.concatenate(rows).astype(float), starts, truth)


def _scores(model: AttentionModel | None, texts: pa.Array) -> np.ndarray:
    """Scores of a batch of texts; passages of a few hundred texts are held at once."""
    scores = np.full(len(texts), 0.5)
    for at in range(0, len(texts) if model else 0, 500):
        bags = [passages(t.as_py()) for t in texts.slice(at, 500)]
        scores[at:at + 500] = model.predict(np.concatenate(bags), np.cumsum([0] + [len(b) for b in bags[:-1]]))
    return scores


def score_quality(docs: DataFrame, model: AttentionModel | None) -> DataFrame:
    """doc_id and score (0 to 1, higher: better) of every document, over its whole text.

    Without a model every score is 0.5.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": pa.array(_scores(model, batch["text"]), pa.float64())})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .mapInArrow(run, "doc_id long, score double")


QUALITY_FOLDS, HELD_OUT_FOLD, GOOD = 4, 2, 0.7


def _held_out() -> Column:
    return fold("doc_id", QUALITY_FOLDS) == HELD_OUT_FOLD


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score all documents with a model that never saw the held-out fold's labels.

    Returns doc_id, held_out, score and predicted (1 from a score of 0.7).
    """
    held_out = _held_out()
    model = train_quality_model(docs, labels, ~held_out)
    return score_quality(docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def accepted_documents(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """``docs`` whose own text the model scores as good, all columns unchanged; nothing is joined or shuffled."""
    def score(text: pa.Array) -> pa.Array:
        return pa.array(_scores(model, text), pa.float64())

    return docs.where(F.arrow_udf(score, "double")(F.col("text").cast("string")) >= GOOD)


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that a quality model trained on ``labels`` rejects, all columns unchanged.

    Labels of one class train no model; then nothing is rejected.
    """
    model = train_quality_model(docs, labels, ~_held_out())
    return docs if model is None else accepted_documents(docs, model)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, with the held-out fold marked."""
    return quality_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
