"""From raw documents to training tokens, in five stages.

``run(spark, data_dir)`` rejects low-quality documents, removes exact copies,
keeps one document of each group of near-duplicates, mixes the sources to their
target weights (a document taken twice is there twice) and encodes what is left.
Every stage is written as Parquet before the next one reads it, so a failure
repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wagebasket.llm.bpe import encode_corpus
from wagebasket.llm.corpus import read_table
from wagebasket.llm.exact_duplicates import drop_exact_duplicates
from wagebasket.llm.mixing import take_mixture
from wagebasket.llm.quality import keep_good_documents
from wagebasket.llm.simhash import drop_near_duplicates
from wagebasket.sources.tables import materialize


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return keep_good_documents(docs, read_table(spark, data_dir, "labels"))


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def different_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their target weights."""
    return take_mixture(docs)


def encoded_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document of the mixture."""
    return encode_corpus(docs)


STAGES = [
    ("quality", good_documents),
    ("exact duplicates", distinct_documents),
    ("near duplicates", different_documents),
    ("mixture", mixed_documents),
    ("tokens", encoded_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``: doc_id and ids of the training mixture."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
