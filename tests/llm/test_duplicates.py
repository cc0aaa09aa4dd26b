"""Exact and near duplicates against brute force, on small made-up rows with odd cases."""

import hashlib
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from wagebasket.llm import embeddings, exact_duplicates, simhash
from wagebasket.llm.components import connected_components

DOCS = "doc_id long, text string, keep_id string"  # keep_id clashes with a result column on purpose
LONG = "word " * 30_000


def brute_components(ids, linked):
    parent = {i: i for i in ids}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in combinations(sorted(ids), 2):
        if linked(a, b):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return {i: root(i) for i in ids}


@pytest.mark.parametrize("hash_bytes", [16, 1, 0])
def test_exact_duplicates(spark, hash_bytes):
    """A shorter hash makes different texts collide; comparing bytes must keep them apart."""
    texts = ["a  b", "a b", "a\t\nb", "A b", "", None, " ", " ", LONG, LONG, *[f"text {i % 7}" for i in range(40)]]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    got = exact_duplicates.exact_duplicates(spark.createDataFrame(rows, DOCS),
                                            content_hash=lambda d: F.substring(d, 1, hash_bytes)).collect()
    same = {i: re.sub("[\\x20\\x09-\\x0D]+", " ", t or "") for i, t, _ in rows}
    assert len(got) == len(rows)
    for r in got:
        group = [i for i in same if same[i] == same[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (min(group), len(group), r.doc_id == min(group))
        assert r.text_sha256 == hashlib.sha256(same[r.doc_id].encode()).hexdigest()


def test_exact_duplicates_of_repeated_and_missing_rows(spark):
    empty = spark.createDataFrame([], DOCS)
    assert exact_duplicates.exact_duplicates(empty).count() == 0
    rows = [(1, "a", "x"), (1, "a", "x"), (2, "a", "x"), (None, "a", "x"), (3, "b", "x")]
    left = exact_duplicates.drop_exact_duplicates(spark.createDataFrame(rows, DOCS))
    assert left.columns == ["doc_id", "text", "keep_id"]
    assert sorted(r.doc_id for r in left.where("doc_id IS NOT NULL").collect()) == [1, 3]


def slow_fingerprint(text):
    words = re.findall("[^\\x20\\x09-\\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints():
    for text in [None, "", " \n", "one", "One two THREE", "É a b c d É", "a b c d a b c d a b c d", LONG[:5000]]:
        assert simhash.fingerprint(text) == slow_fingerprint(text), text


def test_near_duplicates_match_brute_force(spark):
    """Random fingerprints, chains of neighbours, and a band value shared by many."""
    rng = np.random.default_rng(3)
    prints = [int(x) for x in rng.integers(0, 2 ** 63, 300, dtype=np.uint64)] + [0, 0, 2 ** 64 - 1]
    for _ in range(500):
        flips = rng.choice(64, rng.integers(1, 7), replace=False)
        prints.append(prints[int(rng.integers(0, len(prints)))] ^ sum(1 << int(b) for b in flips))
    prints += [int(x) for x in rng.integers(0, 2 ** 12, 600, dtype=np.uint64)]
    rows = list(enumerate(np.array(prints, np.uint64).view(np.int64).tolist()))
    got = simhash.near_duplicate_components(spark.createDataFrame(rows, "doc_id long, fingerprint long")).collect()
    want = brute_components(range(len(prints)), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    assert {r.doc_id: r.component_id for r in got} == want


def test_near_duplicates_of_odd_texts(spark):
    rows = [(5, None, "x"), (6, "", "x"), (7, LONG, "x"), (8, LONG + "end", "x")]
    got = {r.doc_id: r.component_id for r in simhash.simhash_components(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {5: 5, 6: 5, 7: 7, 8: 7}
    assert simhash.simhash_components(spark.createDataFrame([], DOCS)).count() == 0


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(200)] + [(300, 301), (301, 300), (302, 302), (None, 5)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 201)}, 301: 300}


def test_embedding_links_match_brute_force(spark):
    """Pairs, equal vectors, a crowd of near copies, and vectors that can't be compared."""
    rng = np.random.default_rng(5)
    vectors = [rng.normal(size=16) for _ in range(300)]
    vectors += [vectors[i] + rng.normal(scale=0.2, size=16) for i in range(60)]
    vectors += [vectors[0] * 3, vectors[1], vectors[1]] + [vectors[2] + rng.normal(scale=0.05, size=16) for _ in range(300)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(10_000 + i, v) for i, v in enumerate(odd)]
    got = {r.vec_id: r for r in embeddings.near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = np.stack(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    want = brute_components(range(len(vectors)), lambda a, b: near[a, b])
    assert {i: (got[i].n_links, got[i].component_id) for i in want} == {i: (near[i].sum() - 1, want[i]) for i in want}
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in range(10_000, 10_006))
    assert embeddings.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0


def test_crowds_do_not_hide_links_between_them(spark):
    """Pairs of tight groups at a cosine of 0.93: each group is larger than a neighbour list."""
    rng = np.random.default_rng(1)
    centres = np.linalg.qr(rng.normal(size=(128, 128)))[0]
    vectors = []
    for one, way in zip(centres[::2], centres[1::2]):
        for centre in (one, 0.93 * one + (1 - 0.93 ** 2) ** 0.5 * way):
            vectors += [centre + rng.normal(scale=0.001, size=128) for _ in range(10)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    got = embeddings.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {(r.vec_id, r.n_links, r.component_id) for r in got} == {(i, 19, i // 20 * 20) for i in range(len(rows))}


def test_links_just_above_the_threshold_join_components(spark):
    """Cosines of 0.90005 link and of 0.89995 don't, though single precision and rounding come close to either."""
    axes = np.eye(16)
    vectors = []
    for k, cosine in enumerate([0.90005, 0.9000001, 0.89995, 0.8999999]):
        vectors += [axes[2 * k], cosine * axes[2 * k] + (1 - cosine ** 2) ** 0.5 * axes[2 * k + 1]]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    got = embeddings.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in got) == [
        (0, 1, 0), (1, 1, 0), (2, 1, 2), (3, 1, 2), (4, 0, 4), (5, 0, 5), (6, 0, 6), (7, 0, 7)]
