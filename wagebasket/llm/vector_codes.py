"""Compress vectors to a few bytes: product quantisation in exact integer arithmetic.

Vectors are scaled to integers and cut into parts; every part is stored as the
number of the nearest entry of its position's codebook. Codebooks are refined over
a few rounds. A round reads all vectors once; tasks add up the parts of each entry
before anything is shuffled, and the driver sees one sum per entry.

The nearest entry is found on Walsh-Hadamard transforms of the zero-padded parts.
The transform keeps distances (times the padded size) and puts most of them into
the first coefficients in sequency order, the order of sign changes. Squared
differences are accumulated in that order, and an entry is given up as soon as its
sum exceeds the distance of an entry already known.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagebasket.llm.corpus import read_table
from wagebasket.sources.tables import materialize

FIRST = 4
ROWS = 1000
LARGEST = 2 ** 40


def walsh(parts: np.ndarray) -> np.ndarray:
    """Integer Walsh-Hadamard transform of each row, zero-padded to a power of two, in sequency order."""
    size = 1 << max(parts.shape[1] - 1, 0).bit_length()
    rows, signs = np.zeros((len(parts), size), parts.dtype), np.eye(size, dtype=np.int64)
    rows[:, :parts.shape[1]] = parts
    for table in (rows, signs):
        half = 1
        while half < size:
            pairs = table.reshape(len(table), -1, 2, half)
            low, high = pairs[:, :, 0].copy(), pairs[:, :, 1].copy()
            pairs[:, :, 0], pairs[:, :, 1] = low + high, low - high
            half *= 2
    return rows[:, np.argsort((signs[1:] != signs[:-1]).sum(axis=0))]


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest of ``entries`` to each row of ``parts`` (of equals the first) and its squared distance.

    Both hold integers. Those too large for 64-bit sums are computed with Python's own.
    """
    largest = max((int(np.abs(x).max()) for x in (parts, entries) if x.size), default=0)
    size = 1 << max(parts.shape[1] - 1, 0).bit_length()
    kind = np.int64 if 4 * largest * largest * size ** 3 < 2 ** 63 else object
    asked, known = walsh(parts.astype(kind)), walsh(entries.astype(kind))
    gap = asked[:, None, :FIRST] - known[:, :FIRST]
    total = (gap * gap).sum(axis=2)
    gap = asked - known[total.argmin(axis=1)]
    limit = (gap * gap).sum(axis=1)
    row, entry = np.nonzero(total <= limit[:, None])
    total, at = total[row, entry], FIRST
    while at < size:
        gap = asked[row, at:2 * at] - known[entry, at:2 * at]
        total = total + (gap * gap).sum(axis=1)
        stays = (total <= limit[row]).astype(bool)
        row, entry, total, at = row[stays], entry[stays], total[stays], 2 * at
    order = np.lexsort((entry, total, row)) if kind is np.int64 else np.array(
        sorted(range(len(row)), key=lambda i: (row[i], total[i], entry[i])), np.int64)
    first = order[np.flatnonzero(np.append(True, row[order][1:] != row[order][:-1]))] if len(row) else order
    return entry[first], total[first] // size


def _scaled(vectors: DataFrame, id_col: str, vector_col: str, label_col: str, scale: int, parts: int) -> tuple[DataFrame, int]:
    """Usable vectors as integers (vec_id, label, vector: little-endian 64-bit), and the size of a part."""
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).alias("label"),
                          F.col(vector_col).cast("array<double>").alias("v"))
    usable = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) * scale < LARGEST))
    rows = rows.where(F.coalesce(usable, F.lit(False)))
    size = -(-(rows.agg(F.max(F.size("v"))).first()[0] or 1) // parts)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            filled = np.zeros((batch.num_rows, parts * size))
            count = np.diff(batch["v"].offsets.to_numpy())
            filled[np.arange(parts * size) < count[:, None]] = batch["v"].flatten().to_numpy(zero_copy_only=False)
            whole = np.floor(filled * scale).astype("<i8")
            yield pa.record_batch({"vec_id": batch["vec_id"], "label": batch["label"],
                                   "vector": pa.array([v.tobytes() for v in whole], pa.binary())})

    kind = rows.schema["label"].dataType.simpleString()
    return materialize(rows.mapInArrow(pack, f"vec_id long, label {kind}, vector binary"), "scaled-vectors"), size


def _cut(column: pa.Array, parts: int, size: int) -> np.ndarray:
    """Rows of a binary column as integers by row, part and position."""
    return np.frombuffer(b"".join(column.to_pylist()), "<i8").reshape(-1, parts, size)


def _refine(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """Replace each entry by the mean, rounded down, of the parts nearest to it."""
    parts, entries, size = books.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(parts * entries, np.int64), np.zeros((parts * entries, size), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                cut = _cut(batch["vector"].slice(at, ROWS), parts, size)
                for p in range(parts):
                    slot = p * entries + nearest(cut[:, p], books[p])[0]
                    count += np.bincount(slot, minlength=len(count))
                    order = np.argsort(slot, kind="stable")
                    starts = np.flatnonzero(np.append(True, np.diff(slot[order]) > 0))
                    total[slot[order[starts]]] += np.add.reduceat(cut[order, p], starts)
        used = np.flatnonzero(count)
        yield pa.record_batch({"slot": pa.array(used), "n": pa.array(count[used]),
                               "total": pa.array(list(total[used]), pa.list_(pa.int64()))})

    exact = "decimal(38,0)"
    sums = rows.select("vector").mapInArrow(add_up, "slot long, n long, total array<long>").groupBy("slot").agg(
        F.sum("n").alias("n"), F.array(*[F.sum(F.get("total", F.lit(i)).cast(exact)) for i in range(size)]).alias("total"))
    books = books.reshape(-1, size).copy()
    for slot, n, total in sums.collect():
        books[slot] = [int(x) // n for x in total]
    return books.reshape(parts, entries, size)


def train_codebooks(rows: DataFrame, size: int, parts: int = 4, entries: int = 256, rounds: int = 4) -> np.ndarray:
    """Codebooks (part, entry, position) of stored vectors, started from those of the smallest ids.

    A repeated id gives one entry, its smallest vector in byte order; a missing id
    counts as the largest. Fewer than ``entries`` ids give as many entries as there are.
    """
    ids = rows.select("vec_id").distinct().orderBy(F.col("vec_id").asc_nulls_last()).limit(entries)
    chosen = [r.vec_id for r in ids.collect()]
    is_first = F.col("vec_id").isin([i for i in chosen if i is not None]) | (F.col("vec_id").isNull() & (None in chosen))
    first = rows.where(is_first).groupBy("vec_id").agg(F.min("vector").alias("vector")).toArrow().sort_by("vec_id")
    books = _cut(first["vector"], parts, size).transpose(1, 0, 2)
    for _ in range(rounds if books.size else 0):
        books = _refine(rows, books)
    return books


def encode_vectors(rows: DataFrame, books: np.ndarray) -> DataFrame:
    """vec_id, label, code (one byte per part) and error (squared distance to the entries) of stored vectors."""
    parts, _, size = books.shape

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                cut = _cut(part["vector"], parts, size)
                found = [nearest(cut[:, p], books[p]) for p in range(parts)]
                codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
                yield pa.record_batch({
                    "vec_id": part["vec_id"], "label": part["label"], "code": pa.array([c.tobytes() for c in codes], pa.binary()),
                    "error": pa.array(sum(far for _, far in found).tolist(), pa.int64())})

    kind = rows.schema["label"].dataType.simpleString()
    return rows.mapInArrow(encode, f"vec_id long, label {kind}, code binary, error long")


def compress_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                     scale: int = 1024, parts: int = 4, entries: int = 256, rounds: int = 4) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable vectors, and the codebooks that decode them.

    Left out are vectors that are null or hold a null or non-finite component, or
    one of LARGEST or more after scaling. Shorter vectors count as filled up with
    zeros, also where the size isn't a multiple of ``parts``. Without usable
    vectors there are no rows and no entries.
    """
    rows, size = _scaled(vectors, id_col, vector_col, label_col, scale, parts)
    books = train_codebooks(rows, size, parts, entries, rounds)
    return encode_vectors(rows, books), books


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every embedding, its label's total error, and a digest of the codebooks."""
    codes, books = compress_vectors(read_table(spark, data_dir, "embeddings"))
    codes = materialize(codes, "vector-codes")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    totals = materialize(codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    return codes.join(totals, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
