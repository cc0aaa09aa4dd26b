"""Near-duplicate embeddings by NN-descent.

Every vector keeps two short lists of its nearest known neighbours, one within its
connected component and one outside, so that a crowd of close vectors never hides
the way to another. A list that is full of links may hide more of them and doubles
in the next round. Lists start from cells: runs of vectors that are close in a
random direction's order. Then the neighbours of a vector meet each other, since a
neighbour's neighbour is likely a neighbour, and lists keep the best. Lists only
decide who meets: every link seen joins its components, whatever its rank.

An audit compares a bounded set of vectors with all others, a new set each round,
and measures recall: the share of their links that lie within known components.
Rounds end when an audit reaches the wanted recall and nothing joined any more, or
when every vector was audited. Then all members of each component are compared, in
blocks; each pair of blocks is a task of its own, so large components spread.
Links are decided in double precision everywhere, so one just above the threshold
joins components too. Equal vectors are one node with a count throughout.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagebasket.llm.components import connected_components
from wagebasket.llm.corpus import read_table, runs
from wagebasket.sources.tables import materialize

log = logging.getLogger(__name__)

LIST_SIZE = 6
CELL_SIZE = 128
BLOCK_SIZE = 128
DIRECTIONS = 4
AUDITED = 1000
DOUBLINGS = 2


def unit_vectors(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Rows of a binary column of doubles as one matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def _nodes(vectors: DataFrame, id_col: str, vector_col: str) -> tuple[DataFrame, DataFrame]:
    """All rows (vec_id, vector, usable) and the distinct usable vectors (node, copies, unit vector)."""
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("v", lambda x: x != 0), F.lit(False))
    rows = rows.withColumn("key", F.when(usable & F.col("vec_id").isNotNull(), F.md5(F.to_json(F.struct("v")))))
    copies = rows.where("key IS NOT NULL").groupBy("key", "v").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))

    def unit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = []
            for row in batch["v"]:
                v = row.values.to_numpy(zero_copy_only=False)
                v = v / np.abs(v).max()
                data.append((v / np.linalg.norm(v)).tobytes())
            yield pa.record_batch({"key": batch["key"], "node": batch["node"], "copies": batch["copies"],
                                   "size": pa.array([len(d) for d in data], pa.int32()), "unit": pa.array(data, pa.binary())})

    nodes = copies.select("key", "node", "copies", "v") \
        .mapInArrow(unit, "key string, node long, copies long, size int, unit binary")
    return rows.select("vec_id", "key"), materialize(nodes, "vectors")


def _groups(linked: np.ndarray) -> np.ndarray:
    """The first row that each row of a symmetric link matrix reaches; its diagonal is set."""
    first = linked.argmax(axis=1)
    while True:
        lower = np.where(linked, first, len(first)).min(axis=1)
        lower = lower[lower]
        if (lower == first).all():
            return first
        first = lower


def _meet(members: DataFrame, order: list[str], threshold: float) -> DataFrame:
    """Let the members of each cell meet: node, other, cosine of each one's best neighbours in and outside its component.

    Rows without a cosine name two components that links of the cell join.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, edges in runs(batches, ["size", "cell"], CELL_SIZE):
            nodes, components = table["node"].to_numpy(), table["component"].to_numpy()
            found, joined = [], []
            for a, b in zip(edges.tolist(), edges[1:].tolist()):
                if b - a < 2:
                    continue
                node, component = nodes[a:b], components[a:b]
                unit = unit_vectors(table["unit"].slice(a, b - a))
                cosine = unit @ unit.T
                together = component[:, None] == component
                linked = (cosine >= threshold) & ~together
                if linked.any():
                    group = _groups(linked | together)
                    joined.append(np.stack([component, component[group]])[:, component != component[group]])
                    together = group[:, None] == group
                itself = node[:, None] == node
                for hidden in (~together | itself, together):
                    if hidden.all():
                        continue
                    near = np.where(hidden, -2, cosine)
                    best = np.argsort(-near, axis=1)[:, :LIST_SIZE]
                    near = np.take_along_axis(near, best, 1)
                    i, j = np.nonzero(near > -2)
                    found.append((node[i], node[best[i, j]], near[i, j]))
            if found:
                one, other, cosine = map(np.concatenate, zip(*found))
                yield pa.record_batch({"node": pa.array(one), "other": pa.array(other), "cosine": pa.array(cosine.astype(np.float32))})
            if joined:
                one, other = np.unique(np.concatenate(joined, axis=1), axis=1)
                yield pa.record_batch({"node": pa.array(one), "other": pa.array(other), "cosine": pa.nulls(len(one), pa.float32())})

    met = members.repartitionByRange(*order).sortWithinPartitions(*order).select("size", "cell", "node", "component", "unit") \
        .mapInArrow(run, "node long, other long, cosine float")
    return materialize(met, "met-vectors")


def _first_lists(nodes: DataFrame, directions: range, threshold: float) -> DataFrame:
    """Candidates from cells of vectors that random directions order alike."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            where = [np.zeros((0, 0))] * batch.num_rows
            for i, data in enumerate(batch["unit"].to_pylist()):
                v = np.frombuffer(data, np.float64)
                where[i] = v
            codes = np.zeros((batch.num_rows, len(directions)), np.int64)
            for size in set(map(len, where)):
                rows = [i for i, v in enumerate(where) if len(v) == size]
                stack = np.stack([where[i] for i in rows])
                for k, direction in enumerate(directions):
                    planes = np.random.default_rng([direction, size]).normal(size=(size, 40))
                    bits = (stack @ planes > 0).astype(np.int64)
                    codes[rows, k] = bits @ (1 << np.arange(39, -1, -1, dtype=np.int64))
            for k, direction in enumerate(directions):
                yield pa.record_batch({"size": batch["size"], "cell": pa.array([direction] * batch.num_rows, pa.int64()),
                                       "code": pa.array(codes[:, k]), "node": batch["node"],
                                       "component": batch["component"], "unit": batch["unit"]})

    placed = nodes.select("size", "node", "component", "unit") \
        .mapInArrow(place, "size int, cell long, code long, node long, component long, unit binary")
    return _meet(placed, ["size", "cell", "code", "node"], threshold)


def _best(candidates: DataFrame, components: DataFrame, threshold: float, turn: int) -> DataFrame:
    """The LIST_SIZE nearest distinct neighbours of each node within its component, and as many outside.

    Links may take twice the places of the round before, DOUBLINGS times; what longer lists would
    show, the audit finds.
    """
    from pyspark.sql import Window

    of = lambda end: components.select(F.col("node").alias(end), F.col("component").alias(f"{end}_component"))
    rows = candidates.where("cosine IS NOT NULL").groupBy("node", "other").agg(F.max("cosine").alias("cosine")) \
        .join(of("other"), "other").join(of("node"), "node") \
        .withColumn("within", F.col("node_component") == F.col("other_component"))
    rank = F.row_number().over(Window.partitionBy("node", "within").orderBy(F.desc("cosine"), "other"))
    return rows.withColumn("rank", rank)\
        .where((F.col("rank") <= LIST_SIZE) | ((F.col("cosine") >= threshold) & (F.col("rank") <= LIST_SIZE << min(turn, DOUBLINGS)))) \
        .select("node", "other", "cosine")


def _neighbours_meet(lists: DataFrame, nodes: DataFrame, threshold: float, turn: int) -> DataFrame:
    """Neighbours of each node, in both directions, and the node itself meet in a cell of its own.

    A node with very many neighbours has several runs in its cell, of others in every round.
    """
    both = lists.select(F.col("node").alias("cell"), F.col("other").alias("member")) \
        .union(lists.select("other", "node")).union(lists.select("node", "node")).distinct()
    members = both.join(nodes, F.col("member") == F.col("node")) \
        .select("size", "cell", "node", "component", "unit", F.xxhash64("node", F.lit(turn)).alias("seat"))
    return _meet(members, ["size", "cell", "seat"], threshold)


def _audit(nodes: DataFrame, turn: int, turns: int, threshold: float) -> DataFrame:
    """Compare one share of the nodes with every vector: components (node, other) and how many links (n_links) join them.

    A row with node = other counts links within known components.
    """
    queries = nodes.where(F.pmod(F.xxhash64("node"), F.lit(turns)) == turn).select("node", "size", "component", "unit").toArrow()
    by_size = {}
    for size in set(queries["size"].to_pylist()):
        rows = queries.filter(pa.compute.equal(queries["size"], size))
        by_size[size] = (rows["component"].to_numpy(), unit_vectors(rows["unit"]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            component, size = batch["component"].to_numpy(), batch["size"].to_numpy()
            for s in set(size.tolist()) & set(by_size):
                asked, unit = by_size[s]
                mine = np.flatnonzero(size == s)
                i, j = np.nonzero(unit_vectors(batch["unit"].take(pa.array(mine))) @ unit.T >= threshold)
                (a, b), n = np.unique(np.stack([component[mine[i]], asked[j]]), axis=1, return_counts=True)
                yield pa.record_batch({"node": pa.array(a), "other": pa.array(b), "n_links": pa.array(n)})

    return materialize(nodes.select("component", "size", "unit").mapInArrow(run, "node long, other long, n_links long")
                       .groupBy("node", "other").agg(F.sum("n_links").alias("n_links")), "audited-links")


def _recall(audited: DataFrame) -> float:
    """Share of the audited links that lie within known components; those of vectors to themselves count as known."""
    known, total = audited.agg(F.sum(F.when(F.col("node") == F.col("other"), F.col("n_links"))), F.sum("n_links")).first()
    return (known or 0) / total if total else 1.0


def _join_components(components: DataFrame, joins: DataFrame) -> tuple[DataFrame, bool]:
    """The component of each node after joining pairs of components (node, other), and whether there were any."""
    moved = connected_components(joins.select(F.col("node").alias("a"), F.col("other").alias("b")))
    if moved.isEmpty():
        return components, False
    moved = moved.select(F.col("component").alias("lowest"), F.col("node").alias("component"))
    return materialize(components.join(moved, "component", "left")
                       .select("node", F.coalesce("lowest", "component").alias("component")), "vector-components"), True


def _compare_components(components: DataFrame, nodes: DataFrame, threshold: float) -> DataFrame:
    """Exact number of linked vectors of each node within its component: node, n_links, copies included."""
    sizes = materialize(components.groupBy("component").agg(F.count("*").alias("members")).where("members > 1")
                        .select("component", F.ceil(F.col("members") / BLOCK_SIZE).alias("blocks")), "component-sizes")
    members = components.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("node"), "blocks")) \
        .join(nodes.drop("key"), "node")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, edges in runs(batches, ["component", "block"], 2 * BLOCK_SIZE):
            cut = lambda c: [table[c].slice(a, b - a) for a, b in zip(edges.tolist(), edges[1:].tolist())]
            first = {c: pa.array(table[c].to_numpy()[edges[:-1]]) for c in ("component", "block", "blocks")}
            yield pa.record_batch({
                **first, "nodes": pa.array([x.to_numpy().tobytes() for x in cut("node")], pa.binary()),
                "copies": pa.array([x.to_numpy().tobytes() for x in cut("copies")], pa.binary()),
                "units": pa.array([b"".join(x.to_pylist()) for x in cut("unit")], pa.binary())})

    blocks = materialize(
        members.repartition("component", "block").sortWithinPartitions("component", "block")
        .select("component", "block", "blocks", "node", "copies", "unit")
        .mapInArrow(pack, "component long, block long, blocks long, nodes binary, copies binary, units binary"), "component-blocks")
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    asking = blocks.select("component", "block", every.alias("other_block"), "nodes", "units")
    others = blocks.select("component", F.col("block").alias("other_block"), every.alias("block"),
                           F.col("copies").alias("other_copies"), F.col("units").alias("other_units"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for nodes_, units, copies, others_ in zip(*(batch[c].to_pylist()
                                                        for c in ("nodes", "units", "other_copies", "other_units"))):
                node, weight = np.frombuffer(nodes_, np.int64), np.frombuffer(copies, np.int64)
                left = np.frombuffer(units, np.float64).reshape(len(node), -1)
                right = np.frombuffer(others_, np.float64).reshape(len(weight), -1)
                yield pa.record_batch({"node": pa.array(node), "n_links": pa.array((left @ right.T >= threshold) @ weight)})

    pairs = asking.join(others, ["component", "block", "other_block"]).select("nodes", "units", "other_copies", "other_units")
    return pairs.mapInArrow(compare, "node long, n_links long").groupBy("node").agg((F.sum("n_links") - 1).alias("n_links"))


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           threshold: float = 0.9, recall: float = 1.0) -> DataFrame:
    """Link vectors whose cosine reaches ``threshold``.

    Returns one row per row of ``vectors``: vec_id, n_links (other vectors linked
    directly), component_id (smallest vec_id reachable) and kept. Vectors that are
    null, empty, zero or hold a null or non-finite component link with nothing;
    vectors of different sizes never link. Equal vectors always link. The search
    goes on until an audit finds the share ``recall`` of its links known; each
    round's recall is logged.
    """
    rows, nodes = _nodes(vectors, id_col, vector_col)
    components = nodes.select("node", F.col("node").alias("component"))
    turns = nodes.count() // AUDITED + 1
    candidates = None
    for turn in range(turns):
        directions = range(turn * DIRECTIONS, (turn + 1) * DIRECTIONS)
        cells = _first_lists(nodes.join(components, "node"), directions, threshold)
        components, by_cells = _join_components(components, cells.where("cosine IS NULL"))
        lists = materialize(_best(cells if candidates is None else candidates.unionByName(cells), components, threshold, turn),
                            "neighbour-lists")
        known = nodes.join(components, "node")
        met = _neighbours_meet(lists, known, threshold, turn)
        components, by_neighbours = _join_components(components, met.where("cosine IS NULL").select("node", "other"))
        audited = _audit(nodes.join(components, "node"), turn, turns, threshold)
        components, _ = _join_components(components, audited.select("node", "other"))
        reached = _recall(audited)
        log.info("round %d: %.4f of the audited links were known", turn + 1, reached)
        if reached >= recall and not by_cells and not by_neighbours:
            break
        candidates = lists.unionByName(met)
    counts = materialize(
        nodes.select("key", "node", "copies").join(components, "node", "left")
        .join(_compare_components(components, nodes, threshold), "node", "left")
        .select("key", F.coalesce("n_links", F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "node").alias("component_id")), "vector-links")
    return rows.join(counts, "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")) \
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate links and groups of all embeddings."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
