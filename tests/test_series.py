"""Consecutive-year pairing against a brute-force pairing of small rows, odd rows included."""

from itertools import product

from wagebasket.operators.series import next_year_pairs

ROWS = [
    ("a", 2001, 1.0), ("a", 2002, 2.0), ("a", 2002, 2.5),  # a key repeated within a year
    ("a", 2004, 4.0),                                      # a gap that must not be bridged
    ("b", 2001, None), ("b", 2002, 3.0),                   # a NULL value still pairs
    ("b", None, 9.0), (None, 2001, 1.0), (None, 2002, 1.0),  # NULL year and NULL key never pair
]


def brute_force(rows):
    out = []
    for (k1, y1, v1), (k2, y2, v2) in product(rows, rows):
        if k1 is not None and k1 == k2 and y1 is not None and y2 is not None and y2 == y1 + 1:
            out.append((k1, y1, v1, y2, v2))
    return sorted(out, key=repr)


def test_pairs_match_brute_force(spark):
    df = spark.createDataFrame(ROWS, "k string, year int, v double")
    got = next_year_pairs(df, ["k"], ["v"])
    assert got.columns == ["k", "year_from", "v_from", "year_to", "v_to"]
    assert sorted((tuple(r) for r in got.collect()), key=repr) == brute_force(ROWS)


def test_pairs_without_keys(spark):
    rows = [(2001, 1.0), (2002, 2.0), (2003, None), (2005, 5.0), (None, 7.0)]
    df = spark.createDataFrame(rows, "year int, v double")
    got = sorted(tuple(r) for r in next_year_pairs(df, [], ["v"]).collect())
    assert got == [(2001, 1.0, 2002, 2.0), (2002, 2.0, 2003, None)]
