"""Vector codes against plain integer k-means, on small made-up vectors."""

import hashlib
import math

import numpy as np
import pytest

from wagebasket.llm import vector_codes


def slow_nearest(part, book):
    far = [sum((int(x) - int(y)) ** 2 for x, y in zip(part, entry)) for entry in book]
    return far.index(min(far)), min(far)


def slow_codes(vectors, parts=4, entries=256, rounds=4):
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in vectors.items()}
    size = len(next(iter(whole.values()))) // parts
    cut = {i: [v[p * size:(p + 1) * size] for p in range(parts)] for i, v in whole.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]
    for _ in range(rounds):
        for p in range(parts):
            groups = {}
            for v in cut.values():
                groups.setdefault(slow_nearest(v[p], books[p])[0], []).append(v[p])
            for entry, members in groups.items():
                books[p][entry] = [sum(c) // len(members) for c in zip(*members)]
    found = {i: [slow_nearest(v[p], books[p]) for p in range(parts)] for i, v in cut.items()}
    return {i: (bytes(e for e, _ in f), sum(d for _, d in f)) for i, f in found.items()}, books


def test_codes_match_plain_integer_arithmetic(spark):
    """Repeated vectors give ties between equal entries; vectors that can't be used are left out."""
    rng = np.random.default_rng(2)
    vectors = {i: rng.normal(size=12).round(2).tolist() for i in range(400)}
    vectors |= {1000 + i: vectors[i % 7] for i in range(50)}
    odd = [None, [None] + [1.0] * 11, [float("nan")] * 12, [float("-inf")] * 12]
    rows = [(i, v, i % 3 if i % 5 else None) for i, v in vectors.items()] + [(-i, v, 1) for i, v in enumerate(odd, 1)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    codes, books = vector_codes.compress_vectors(frame)
    want, want_books = slow_codes(vectors)
    assert {r.vec_id: (bytes(r.code), r.error) for r in codes.collect()} == want
    assert books.tolist() == want_books


@pytest.mark.parametrize("spread, size", [(3, 5), (1000, 16), (2 ** 38, 3), (1, 1)])
def test_nearest_entry_is_exact(spread, size):
    rng = np.random.default_rng(size)
    parts, entries = (rng.integers(-spread, spread + 1, (n, size)) for n in (60, 40))
    entry, far = vector_codes.nearest(parts, entries)
    assert [(int(e), int(f)) for e, f in zip(entry, far)] == [slow_nearest(p, entries) for p in parts]


def test_report_of_labels_and_odd_tables(spark, tmp_path):
    rows = [(1, [1.0, 2.0, 3.0], None, "x"), (1, [1.0, 2.0, 3.5], None, "x"), (None, [9.0, 9.0, 9.0, 9.0, 1.0], 2, "x"), (5, [], 2, "x")]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, code string")
    for name, table in {"some": frame, "none": frame.limit(0)}.items():
        table.write.parquet(str(tmp_path / name / "embeddings.parquet"))
    got = vector_codes.vector_codes(spark, str(tmp_path / "some")).collect()
    assert len(got) == 4 and all(len(r.code) == 8 for r in got)
    for label in ({1}, {None, 5}):
        group = [r for r in got if r.vec_id in label]
        assert {r.label_error for r in group} == {sum(r.error for r in group)}
    assert vector_codes.vector_codes(spark, str(tmp_path / "none")).count() == 0
    assert len({r.codebooks_sha256 for r in got}) == 1 and len(got[0].codebooks_sha256) == len(hashlib.sha256().hexdigest())
