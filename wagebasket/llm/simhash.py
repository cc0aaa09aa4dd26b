"""Near-duplicates by SimHash fingerprints, searched with a Gray-order hierarchical index.

Every text gets a 64-bit fingerprint of its word shingles. To find all pairs
within ``max_bits`` differing bits, the 64 bits are cut into blocks: two
fingerprints that close agree on all but ``max_bits`` of them. For each choice of
blocks to agree on, the distinct fingerprints are reordered so that these lead and
sorted by Gray rank, which puts equal leading patterns and then similar ones side
by side. The number of blocks grows with the number of fingerprints.
Runs of the sorted order form the leaves of the index. A leaf, and groups of
members inside it, carry the bits that all their members share; a search adds up
the differing bits from the top down and drops a whole group once the sum
exceeds the limit.

Sorting by range splits a pattern that very many fingerprints share into many
leaves, so no task ever holds a whole group. A comparison of two leaves returns
a spanning forest of the links it found rather than all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagebasket.llm.components import connected_components
from wagebasket.llm.corpus import read_table, runs
from wagebasket.llm.row_marks import keyed_rows, only_rows, smallest_row
from wagebasket.sources.tables import materialize

BITS = 64
LEAF_SIZE = 256
GROUP_SIZE = 16
PAIRS_PER_ROW = 200  # comparisons that cost as much as sorting one more row
SEED = 42


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """Unsigned 64-bit SimHash of a text's word shingles; 0 for a text without words.

    A-Z are lower-cased; words are runs without ASCII white space. A text with
    fewer words than a shingle counts as one shingle.
    """
    import xxhash

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    size = min(shingle_words, len(words))
    stops = ends[size - 1:].tolist()
    starts = [0, *(ends[:len(stops) - 1] + 1).tolist()]
    total = np.zeros(BITS, np.int64)
    for at in range(0, len(stops), 65536):
        pieces = [joined[a:b] for a, b in zip(starts[at:at + 65536], stops[at:at + 65536])]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, pieces, repeat(SEED)), "<u8", len(pieces))
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        total += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(total * 2 > len(stops), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``docs`` (doc_id, text and any key columns) with each text replaced by its fingerprint, 64 bits as a long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch["text"]), np.uint64,
                                 batch.num_rows)
            yield pa.record_batch({**{c: batch[c] for c in keys}, "fingerprint": pa.array(prints.view(np.int64))})

    rows = docs.withColumns({"doc_id": F.col("doc_id").cast("long"), "text": F.col("text").cast("string")})
    keys = [c for c in rows.columns if c != "text"]
    return rows.mapInArrow(run, ", ".join(f"{c} long" for c in [*keys, "fingerprint"]))


def search_orders(count: int, max_bits: int) -> list[tuple[list[tuple[int, int]], int]]:
    """Orders of the 64 bits in which ``count`` fingerprints are sorted to find all close pairs.

    The bits are cut into blocks. Two fingerprints that differ in ``max_bits`` bits
    agree on all but ``max_bits`` blocks, so every choice of that many blocks leads
    one order. More blocks mean more orders but longer leading patterns, shared by
    fewer strangers; the number of blocks with the least work is taken. Returns
    each order's blocks (lowest bit, width) and the width of its leading pattern.
    """
    def orders(blocks: int) -> list[tuple[list[tuple[int, int]], int]]:
        cuts = [BITS * i // blocks for i in range(blocks + 1)]
        parts = [(a, b - a) for a, b in zip(cuts, cuts[1:])]
        return [([*lead, *(p for p in parts if p not in lead)], sum(width for _, width in lead))
                for lead in combinations(parts, blocks - max_bits)]

    def work(plan: list[tuple[list[tuple[int, int]], int]]) -> float:
        return sum(count + count ** 2 / 2 ** width / PAIRS_PER_ROW for _, width in plan)

    return min((orders(blocks) for blocks in range(max_bits + 1, min(max_bits + 5, BITS) + 1)), key=work)


def reordered(bits: Column, blocks: list[tuple[int, int]]) -> Column:
    """The fingerprint with its blocks (lowest bit, width) put into the given order, first block on top."""
    out, free = F.lit(0).cast("long"), BITS
    for low, width in blocks:
        free -= width
        part = F.shiftrightunsigned(F.shiftleft(bits, BITS - low - width), BITS - width)
        out = out.bitwiseOR(F.shiftleft(part, free))
    return out


def gray_rank(bits: Column) -> Column:
    """Position of a bit pattern in the Gray sequence, as a long that sorts like the unsigned number."""
    for step in (1, 2, 4, 8, 16, 32):
        bits = bits.bitwiseXOR(F.shiftrightunsigned(bits, step))
    return bits.bitwiseXOR(F.lit(-2 ** 63))


def _leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn rows sorted by band and Gray rank into leaves with the bits that all members share."""
    for table, edges in runs(batches, ["band", "value"], LEAF_SIZE):
        band, value, prints = (table[c].to_numpy() for c in ("band", "value", "fingerprint"))
        starts = edges[:-1]
        ones, zeros = np.bitwise_and.reduceat(prints, starts), np.bitwise_and.reduceat(~prints, starts)
        yield pa.record_batch({
            "band": pa.array(band[starts]), "value": pa.array(value[starts]), "leaf": pa.array(prints[starts]),
            "shared": pa.array(ones | zeros), "pattern": pa.array(ones),
            "prints": pa.array([prints[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary())})


def close_pairs(left: np.ndarray, right: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs (i, j) with at most ``max_bits`` differing bits; both unsigned and in Gray order.

    ``right`` is searched through two upper levels of shared bits: the whole leaf
    and groups of GROUP_SIZE members. Each level counts only the bits that it
    adds, so a member's own bits are compared only where its group survives.
    """
    starts = np.arange(0, len(right), GROUP_SIZE)
    ones, zeros = np.bitwise_and.reduceat(right, starts), np.bitwise_and.reduceat(~right, starts)
    top_one, top_zero = np.bitwise_and.reduce(ones), np.bitwise_and.reduce(zeros)
    top, shared = top_one | top_zero, ones | zeros
    differ = np.bitwise_count((left ^ top_one) & top)
    query = np.flatnonzero(differ <= max_bits)
    below = differ[query, None] + np.bitwise_count((left[query, None] ^ ones) & (shared & ~top))
    row, group = np.nonzero(below <= max_bits)
    member = group[:, None] * GROUP_SIZE + np.arange(GROUP_SIZE)
    inside = member < len(right)
    member = np.minimum(member, len(right) - 1)
    rest = np.bitwise_count((left[query[row], None] ^ right[member]) & ~shared[group, None])
    hit, at = np.nonzero((below[row, group][:, None] + rest <= max_bits) & inside)
    return query[row[hit]], member[hit, at]


def spanning_forest(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
    """Fewest of the links a[i]-b[i] that connect the same nodes."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x

    kept = []
    for x, y in zip(a.tolist(), b.tolist()):
        low, high = sorted((root(x), root(y)))
        if low != high:
            parent[high] = low
            kept.append((x, y))
    return kept


def near_duplicate_components(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Group documents linked by fingerprints with at most ``max_bits`` differing bits.

    ``prints`` is a stored table of doc_id and fingerprint, which may have more
    columns. Adds group (one number per group of linked fingerprints) and
    component_id, the smallest doc_id of the group; null if none of its rows has one.
    """
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("lowest")), "fingerprints")
    orders = F.array(*[F.struct(F.lit(i).alias("band"), F.lit(BITS - width).alias("rest"),
                                reordered(F.col("fingerprint"), blocks).alias("turned"))
                       for i, (blocks, width) in enumerate(search_orders(distinct.count(), max_bits))])
    banded = distinct.select("fingerprint", F.explode(orders).alias("o")).select(
        "fingerprint", "o.band", F.expr("shiftrightunsigned(o.turned, o.rest)").alias("value"), gray_rank(F.col("o.turned")).alias("rank"))
    leaves = materialize(
        banded.repartitionByRange("band", "rank").sortWithinPartitions("band", "rank").mapInArrow(
            _leaves, "band int, value long, leaf long, shared long, pattern long, prints binary"), "gray-index")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = []
            for row in zip(batch["prints"].to_pylist(), batch["other_prints"].to_pylist()):
                left, right = (np.frombuffer(x, np.int64) for x in row)
                i, j = close_pairs(left.view(np.uint64), right.view(np.uint64), max_bits)
                a, b = left[i], right[j]
                links += spanning_forest(a[a != b], b[a != b])
            yield pa.record_batch({"a": pa.array([x for x, _ in links], pa.int64()),
                                   "b": pa.array([y for _, y in links], pa.int64())})

    other = leaves.select("band", "value", *[F.col(c).alias(f"other_{c}")
                                             for c in ("leaf", "shared", "pattern", "prints")])
    differing = F.expr("bit_count((pattern ^ other_pattern) & shared & other_shared)")
    pairs = leaves.join(other, ["band", "value"]).where((F.col("leaf") <= F.col("other_leaf")) & (differing <= max_bits))
    links = pairs.select("prints", "other_prints").mapInArrow(compare, "a long, b long")
    grouped = materialize(distinct.join(connected_components(links), F.col("fingerprint") == F.col("node"), "left")
                          .select("fingerprint", "lowest", F.coalesce("component", "fingerprint").alias("group")), "print-groups")
    lowest = materialize(grouped.groupBy("group").agg(F.min("lowest").alias("component_id")), "group-ids")
    resolved = materialize(grouped.join(lowest, "group").select("fingerprint", "group", "component_id"), "fingerprint-components")
    return prints.join(resolved, "fingerprint")


def simhash_components(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """doc_id, fingerprint and component_id of every document, by :func:`near_duplicate_components`.

    Null and empty texts have fingerprint zero and are linked like any other.
    """
    prints = materialize(fingerprints(docs.select("doc_id", "text"), shingle_words), "simhash")
    return near_duplicate_components(prints, max_bits).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, the one with the smallest id; all columns unchanged.

    Rows are told apart by their place in the table, so a repeated id loses no text.
    """
    rows = keyed_rows(docs)
    prints = materialize(fingerprints(rows.select("file", "number", "row.doc_id", "row.text"), shingle_words), "simhash")
    first = near_duplicate_components(prints, max_bits).groupBy("group").agg(smallest_row("doc_id").alias("first"))
    return only_rows(rows, first.select("first.file", "first.number"))


def simhash_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash_components(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
