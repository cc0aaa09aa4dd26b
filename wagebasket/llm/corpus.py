"""What the corpus operators share: reading documents, ASCII white space, data-made folds."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def fold(doc_id: str | Column, folds: int) -> Column:
    """The cross-validation fold of a document, from its id alone."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id) % folds


def labelled_sample(labels: DataFrame, label: str, train: Column, per_class: int) -> DataFrame:
    """At most ``per_class`` ids of each class of ``label`` (0 and 1), the same ones on every run.

    Returns doc_id and label; its size is bounded by the parameter, whatever the table's size.
    """
    rows = labels.where(train & F.col("doc_id").isNotNull()) \
        .select("doc_id", F.col(label).cast("int").alias("label")).distinct()
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    parts = [rows.where(F.col("label") == value).orderBy(*order).limit(per_class) for value in (0, 1)]
    return parts[0].unionByName(parts[1])


def runs(batches: Iterator[pa.RecordBatch], keys: Sequence[str], limit: int) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Cut rows sorted by integer ``keys`` into runs of equal keys, at most ``limit`` rows each.

    Yields tables of whole runs with the runs' edges. Only an unfinished run is
    held back for the next batch, so memory stays bounded however long a key is.
    """
    def edges(table: pa.Table) -> np.ndarray:
        change = np.zeros(table.num_rows, bool)
        change[0] = True
        for key in keys:
            values = table[key].to_numpy()
            change[1:] |= values[1:] != values[:-1]
        starts = np.append(np.flatnonzero(change), table.num_rows)
        return np.append(np.concatenate([np.arange(a, b, limit) for a, b in zip(starts, starts[1:])]), table.num_rows)

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([*held, batch]).combine_chunks()
        cuts = edges(table)
        if len(cuts) > 2:
            yield table.slice(0, cuts[-2]), cuts[:-1]
        held = table.slice(cuts[-2]).combine_chunks().to_batches()
    if held:
        table = pa.Table.from_batches(held)
        yield table, edges(table)


_OPEN_SPACE = re.compile(r" (?:\s|\Z)")
_WORD_SPACE = re.compile(r" (?=\S)")


def opens_space(text: str) -> bool:
    """Whether some space of a text stands before white space or its end."""
    return _OPEN_SPACE.search(text) is not None


def spaced_words(text: str) -> list[str]:
    """Cut a text at every space that stands before a non-space character; that space itself is left out.

    Byte-level tokenisers always start a new piece there, so the parts can be
    encoded apart (with their space put back) and the results joined.
    """
    return _WORD_SPACE.split(text) if opens_space(text) else text.split(" ")
