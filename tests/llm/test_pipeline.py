"""The corpus pipeline on small made-up documents, against a brute-force version of each stage."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from wagebasket.llm import bpe, quality, simhash
from wagebasket.llm.corpus import read_table
from wagebasket.llm.mixing import mix_sources
from wagebasket.llm.row_marks import keyed_rows, marked_rows

#: Column names that clash with names the stages might use; ids repeat and are missing.
COLUMNS = "doc_id long, text string, source string, _id long, `row` string, file int, number int, times int, `a.b` int, class string, _metadata string"
TEXTS = ["x one two three four", "x one  two three four", "y something else entirely, said twice", None, "", "word " * 20_000,
         "word " * 20_000 + "end", *[f"document {i} speaks of {i * 7} things and {i} more" for i in range(40)]]


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    ids = [2, 5, 5, None, None, 7, 8, *range(100, 140)]
    rows = [(i, t, "ab"[n % 2] if n % 5 else None, 1, "r", n, n, 0, 1, "c", "m") for n, (i, t) in enumerate(zip(ids, TEXTS))]
    path = str(tmp_path_factory.mktemp("documents"))
    spark.createDataFrame(rows + rows[:3], COLUMNS).repartition(3).write.parquet(path + "/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(path + "/labels.parquet")
    return path


def same(text):
    return re.sub("[\\x20\\x09-\\x0D]+", " ", text or "")


def close_groups(texts):
    """Texts grouped by fingerprints that differ in at most 4 bits, directly or through others."""
    prints = {t: simhash.fingerprint(t) for t in texts}
    groups = []
    for t, p in prints.items():
        near = [g for g in groups if any((p ^ prints[o]).bit_count() <= 4 for o in g)]
        groups = [g for g in groups if g not in near] + [{t}.union(*near)]
    return groups


def test_stages_lose_no_text(spark, docs):
    stages = dict(corpus_pipeline.STAGES)
    table = read_table(spark, docs, "documents")
    good = stages["quality"](spark, table, docs)
    assert good.count() == table.count()
    distinct = stages["exact duplicates"](spark, table, docs)
    assert Counter(same(r.text) for r in distinct.collect()) == Counter({same(t) for t in TEXTS})
    assert {r.doc_id for r in distinct.collect() if same(r.text) == same(TEXTS[0])} == {2}
    different = stages["near duplicates"](spark, table, docs)
    kept = [r.text for r in different.collect()]
    assert all(sum(t in group for t in kept) == 1 for group in close_groups(set(TEXTS)))
    mixed = stages["mixture"](spark, table, docs)
    taken = mix_sources(table).groupBy("doc_id").agg(F.sum("copies").alias("n")).where("n > 0").collect()
    assert Counter(r.doc_id for r in mixed.collect()) == {r.doc_id: r.n for r in taken}
    assert {c for stage in (good, distinct, different, mixed) for c in [tuple(stage.columns)]} == {tuple(table.columns)}


def test_whole_run_encodes_what_the_stages_keep(spark, docs):
    tokens = corpus_pipeline.run(spark, docs).collect()
    pairs = bpe.load(bpe.multilingual_ranks())
    decoded = Counter(pairs.decode(r.ids).decode() for r in tokens)
    assert set(decoded) <= {t or "" for t in TEXTS} and max(decoded.values()) <= 2
    assert all(len({t or "" for t in group} & set(decoded)) <= 1 for group in close_groups(set(TEXTS)))


def test_rejected_documents_are_judged_by_their_own_text(spark, medium_dir):
    """A good and a bad document that share an id: only the bad one goes."""
    labels = read_table(spark, medium_dir, "labels")
    table = read_table(spark, medium_dir, "documents").withColumn("doc_id", F.lit(1).cast("long"))
    real = read_table(spark, medium_dir, "documents")
    model = quality.train_quality_model(real, labels, F.lit(True))
    good = quality.score_quality(table, model).where(F.col("score") >= quality.GOOD).count()
    kept = quality.accepted_documents(table, model)
    assert 0 < good < table.count() and kept.count() == good


def test_marks_reach_their_rows(spark, tmp_path):
    spark.range(100_000).repartition(3).write.parquet(str(tmp_path / "rows"))
    rows = keyed_rows(spark.read.parquet(str(tmp_path / "rows")))
    times = F.col("row.id") % 5
    marks = rows.select("file", "number", times.alias("times"))
    wrong = marked_rows(rows, marks, most=3).where(F.col("times") != F.least(times, F.lit(3)))
    assert wrong.count() == 0 and marked_rows(rows, marks.limit(0)).where("times = 0").count() == 100_000


@pytest.mark.parametrize("count", [10, 10 ** 5, 10 ** 7, 10 ** 9])
def test_search_work_grows_about_in_line(count):
    """Pairs of strangers that share a leading pattern stay within a few thousand per fingerprint."""
    pairs = sum(count / 2 ** width for _, width in simhash.search_orders(count, 4))
    assert pairs < 5000
    rng = np.random.default_rng(count)
    for one in rng.integers(0, 2 ** 63, 20).tolist():
        other = one ^ sum(1 << int(b) for b in rng.choice(63, 4, replace=False))
        assert any(all((one >> low & (1 << size) - 1) == (other >> low & (1 << size) - 1) for low, size in blocks[:n])
                   for blocks, width in simhash.search_orders(count, 4)
                   for n in [next(k for k in range(len(blocks) + 1) if sum(s for _, s in blocks[:k]) == width)])
