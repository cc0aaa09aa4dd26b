"""Exact de-duplication: group by a 128-bit content hash, keep the smallest id, compare bytes.

Texts are equal when they agree after each run of ASCII white space becomes one
space. Documents are hashed once; only keys and digests are shuffled. Whole texts
are read a second time only where their hash occurs more than once, and tasks
combine equal texts before they shuffle them, so a text copied into a third of all
rows moves about once per task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagebasket.llm.corpus import WHITE_SPACE, read_table
from wagebasket.llm.row_marks import keyed_rows, marked_rows, only_rows, smallest_row
from wagebasket.sources.tables import materialize


def first_128_bits(digest: Column) -> Column:
    return F.substring(digest, 1, 16)


def _classes(rows: DataFrame, id_col: str, text_col: str, content_hash: Callable[[Column], Column]) -> DataFrame:
    """file, number, doc_id, digest and class of each row; rows of one class hold equal texts."""
    text = F.regexp_replace(F.coalesce(F.col(f"row.`{text_col}`"), F.lit("")), WHITE_SPACE, " ")
    digest = F.unhex(F.sha2(text, 256))
    digests = materialize(rows.select("file", "number", F.col(f"row.`{id_col}`").alias("doc_id"), digest.alias("digest"))
                          .withColumn("class", content_hash(F.col("digest"))), "digests")

    repeated = materialize(digests.groupBy("class").count().where("count > 1").select("class"), "repeated-hashes")
    suspects = digests.join(repeated, "class", "left_semi").select("file", "number", F.lit(1).alias("times"))
    texts = marked_rows(rows, suspects).where("times > 0").select("file", "number", text.alias("text"), digest.alias("digest")) \
        .select("file", "number", "text", content_hash(F.col("digest")).alias("class"))
    collisions = materialize(texts.select("class", "text").distinct().groupBy("class").count().where("count > 1").select("class"),
                             "hash-collisions")
    if collisions.isEmpty():
        return digests
    apart = materialize(texts.join(collisions, "class", "left_semi"), "colliding-texts")
    names = apart.groupBy("class", "text").agg(F.min(F.struct("file", "number")).alias("first"))
    own_class = F.concat("class", F.encode(F.to_json("first"), "utf-8"))
    renamed = apart.join(names, ["class", "text"]).select("file", "number", own_class.alias("own_class"))
    return materialize(digests.join(renamed, ["file", "number"], "left")
                       .withColumn("class", F.coalesce("own_class", "class")).drop("own_class"), "digests")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     content_hash: Callable[[Column], Column] = first_128_bits) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    ``content_hash`` derives the grouping hash from a text's SHA-256 digest.
    A null text counts as empty; empty texts are equal to each other. Of equal
    texts the smallest id stays. Rows without an id never stay beside a row with
    one; rows that repeat both id and text share one result. An empty table
    gives an empty result; other columns of ``docs`` are ignored.
    """
    digests = _classes(keyed_rows(docs), id_col, text_col, content_hash)
    groups = materialize(digests.groupBy("class").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
                         .where("group_size > 1"), "duplicate-groups")
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return digests.join(groups, "class", "left").select(
        "doc_id", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each text, the one with the smallest id; all columns unchanged.

    Rows that share an id but not their text are different documents. Texts stay
    where they are: see :mod:`wagebasket.llm.row_marks`.
    """
    rows = keyed_rows(docs)
    first = _classes(rows, "doc_id", "text", first_128_bits).groupBy("class").agg(smallest_row("doc_id").alias("first"))
    return only_rows(rows, first.select("first.file", "first.number"))


def exact_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are exact copies, and which of each group stays."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))
