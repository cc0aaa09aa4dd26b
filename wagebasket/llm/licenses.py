"""Find licence notices with a positional index of their rare words.

Every licence template has a mandatory key phrase and a fuller notice. The index
holds the words of the phrases with their places in the template. For each
document, its rarest licence words are looked up: the two of each phrase that have
the highest inverse document frequency over the whole corpus. Every occurrence of
such a word implies where the template would have to start; the starts that both
words imply are intersected, and only there the phrase is verified word by word.
The share of the notice that stands around it, weighted by rarity, is the score.
Everything is an expression on one row: no joins, no shuffles beyond the document
frequencies.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagebasket.llm.corpus import read_table

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """A licence's label, its mandatory phrase, and a notice that holds the phrase."""
    label: str
    phrase: str
    notice: str
    core: bool = False

    @property
    def words(self) -> list[str]:
        return self.phrase.split()

    def rarest(self, rarity: dict[str, float], count: int = 2) -> list[tuple[str, int]]:
        """The phrase's ``count`` places with the rarest words: word and place, the first of equals."""
        places = sorted(range(len(self.words)), key=lambda i: (-rarity[self.words[i]], i))
        return [(self.words[i], i) for i in places[:count]]

    @property
    def offset(self) -> int:
        """Where the phrase starts in the notice, in words."""
        notice, size = self.notice.split(), len(self.words)
        return next(i for i in range(len(notice)) if notice[i:i + size] == self.words)


TEMPLATES = (
    Template("cc-by", "cc by", "licensed under cc by 4 0", core=True),
    Template("gpl", "general public license", "licensed under the gnu general public license version 3", core=True),
    Template("reserved", "all rights reserved", "all rights reserved", core=True),
    Template("apache", "apache license", "licensed under the apache license version 2 0"),
    Template("bsd", "redistribution and use in source and binary forms",
             "redistribution and use in source and binary forms with or without modification are permitted"),
    Template("cc-by-nc", "cc by nc", "licensed under cc by nc 4 0"),
    Template("cc-by-sa", "cc by sa", "licensed under cc by sa 4 0"),
    Template("mit", "mit license", "released under the mit license"),
    Template("mit", "permission is hereby granted free of charge",
             "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Template("mpl", "mozilla public license", "subject to the terms of the mozilla public license v 2 0"),
)


def text_words(text: Column) -> Column:
    """Lower-cased words: runs of ASCII letters and digits and of all non-ASCII characters.

    Splitting at what stands between them takes a sixth of the time of extracting them.
    """
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), BETWEEN_WORDS), "")


def word_rarity(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES) -> dict[str, float]:
    """Inverse document frequency of each template word, over all documents.

    The result has one number per word of the templates, whatever the corpus.
    """
    vocabulary = sorted({w for t in templates for w in t.notice.split()})
    listed = F.array(*[F.lit(w) for w in vocabulary])
    found = docs.select(F.explode(F.concat(F.array_intersect(text_words(F.col("text")), listed), F.array(F.lit("")))).alias("word"))
    counts = {r["word"]: r["count"] for r in found.groupBy("word").count().collect()}
    total = counts.get("", 0)
    return {w: math.log((total + 1) / (counts.get(w, 0) + 1)) + 1e-6 for w in vocabulary}


def license_notices(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES) -> DataFrame:
    """Licence phrases in every document, over its whole text.

    Returns doc_id, n_words, n_core (places of the core templates' phrases),
    first_word and last_word (their smallest and largest start, counted in words
    from 0; null without a place), core_labels and labels (distinct, sorted,
    comma-joined; labels also has the other templates), and score (0 to 1: the
    best weighted share of a notice found around its phrase). Null and empty
    texts have no words and score 0.
    """
    rarity = word_rarity(docs, templates)
    index = [t.rarest(rarity) for t in templates]
    indexed = sorted({word for postings in index for word, _ in postings})
    rows = docs.select("doc_id", text_words(F.col("text")).alias("words")).withColumn(
        "found", F.array_compact(F.transform("words", lambda w, i: F.when(w.isin(indexed), F.struct(w.alias("word"), i.alias("at"))))))

    def places(t: Template, postings: list[tuple[str, int]]) -> Column:
        implied = [F.transform(F.filter("found", lambda f: f["word"] == word), lambda f: f["at"] - offset)
                   for word, offset in postings]
        return F.filter(reduce(F.array_intersect, implied), lambda s: (s >= 0) & (
            F.slice("words", F.greatest(s, F.lit(0)) + 1, len(t.words)) == F.array(*[F.lit(w) for w in t.words])))

    def share(t: Template, found: str) -> Column:
        weights = [rarity[w] for w in t.notice.split()]
        around = lambda s: sum((F.when(F.get("words", s + (i - t.offset)) == w, weights[i]).otherwise(0.0)
                                for i, w in enumerate(t.notice.split())), F.lit(0.0))
        return F.coalesce(F.array_max(F.transform(found, around)) / sum(weights), F.lit(0.0))

    rows = rows.select("*", *[places(t, p).alias(f"at_{k}") for k, (t, p) in enumerate(zip(templates, index))])
    core = F.concat(*[F.col(f"at_{k}") for k, t in enumerate(templates) if t.core])
    labels = lambda only_core: F.array_join(F.array_sort(F.array_distinct(F.array_compact(F.array(
        *[F.when(F.size(f"at_{k}") > 0, t.label) for k, t in enumerate(templates) if t.core or not only_core])))), ",")
    return rows.select(
        "doc_id", F.size("words").cast("long").alias("n_words"), F.size(core).cast("long").alias("n_core"),
        F.array_min(core).cast("long").alias("first_word"), F.array_max(core).cast("long").alias("last_word"),
        labels(True).alias("core_labels"), labels(False).alias("labels"),
        F.least(F.lit(1.0), F.greatest(*[share(t, f"at_{k}") for k, t in enumerate(templates)])).alias("score"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of every document."""
    return license_notices(read_table(spark, data_dir, "documents")) \
        .withColumnsRenamed({"n_core": "n_base", "core_labels": "base_labels"})
