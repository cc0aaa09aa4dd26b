"""Decide about the rows of a large table without moving them.

A row read from Parquet has a key that no other row has: its file and its number
in that file. Decisions (which rows stay, how often a row is taken) are worked out
on narrow tables of such keys and come back as bitmaps, one bit per row. Eighty
million decisions fit into ten megabytes, so Spark sends them to the texts instead
of shuffling the texts; where they grow beyond its broadcast limit, it shuffles.
Neither ids nor column names of the table matter: both may repeat or clash.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagebasket.sources.tables import materialize

STRETCH = 32768  # bits that Spark's bitmap functions keep together


def keyed_rows(table: DataFrame) -> DataFrame:
    """``table`` as row (a struct of all its columns), file and number.

    A table that isn't read from files as it is gets stored first. A column of
    its own named _metadata is kept like any other.
    """
    def keyed(stored: DataFrame) -> DataFrame:
        place = stored.metadataColumn("_metadata")
        return stored.select(F.struct("*").alias("row"), F.xxhash64(place["file_path"]).alias("file"), place["row_index"].alias("number"))

    try:
        return keyed(table)
    except AnalysisException:
        return keyed(materialize(table, "keyed-rows"))


def smallest_row(doc_id: str | Column) -> Column:
    """Aggregate: file and number of the row with the smallest id; rows without an id come last."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.min(F.struct(doc_id.isNull().alias("missing"), doc_id.alias("doc_id"), "file", "number"))


def marked_rows(rows: DataFrame, marks: DataFrame, most: int = 1) -> DataFrame:
    """``rows`` of :func:`keyed_rows` with times, how often ``marks`` (file, number, times) names them.

    Each row is named at most once and times reaches ``most`` at most; rows that
    aren't named have 0.
    """
    place = F.expr(f"number div {STRETCH}")
    bits = [F.expr(f"bitmap_construct_agg(number % {STRETCH}) FILTER (WHERE times >= {k})").alias(f"bits_{k}")
            for k in range(1, most + 1)]
    maps = materialize(marks.where("times > 0").withColumn("stretch", place).repartition("file", "stretch")
                       .groupBy("file", "stretch").agg(*bits), "row-marks")
    is_set = "getbit(int(conv(hex(substring(bits_{}, int((number % {}) div 8) + 1, 1)), 16, 10)), int(number % 8))"
    times = sum((F.coalesce(F.expr(is_set.format(k, STRETCH)).cast("int"), F.lit(0)) for k in range(1, most + 1)), F.lit(0))
    return rows.withColumn("stretch", place).join(maps, ["file", "stretch"], "left") \
        .select("row", "file", "number", times.alias("times"))


def only_rows(rows: DataFrame, chosen: DataFrame) -> DataFrame:
    """The original table's rows whose file and number ``chosen`` holds, all columns unchanged."""
    return marked_rows(rows, chosen.select("file", "number", F.lit(1).alias("times"))).where("times > 0").select("row.*")
