"""Mix sources to target weights by pivotal dependent rounding.

Every source gets a target number of words; each of its documents should be
taken target / source size times, a fraction such as 1.4. The whole part is
taken outright. The fractions are rounded dependently: two documents meet, mass
moves from one to the other at random until one fraction is 0 or 1, and the one
still fractional meets the next. Expected copies are kept and the total of a
source hardly strays, because documents meet others of similar length first.

Documents meet in blocks of a bounded size. What is left fractional in a block
goes up a reduction tree: blocks of a size class, then size classes of a source.
Blocks, partners and random draws follow from the data alone, so reruns agree
whatever the partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wagebasket.llm.corpus import WORD, read_table
from wagebasket.llm.row_marks import keyed_rows, marked_rows
from wagebasket.sources.tables import materialize

BLOCK = 128
SETTLED = 1e-9
UNIT = ("file long, number long, doc_id long, source_no int, size_class int, slot long, size long, source_size long, target double, "
        "copies long, part double, draw double")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_copies: float) -> DataFrame:
    """Target words per source, from one row per source: source, source_size.

    Sources in code point order (null last) take the weights in turn. Together
    they get ``share`` times all words, split by weight; a target stops at
    ``max_copies`` times its source's size and the excess goes to the others by
    weight. Adds source_no and target. The windows run over one row per source.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    earlier = Window.orderBy("fills_at", "source_no").rowsBetween(Window.unboundedPreceding, -1)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.col("source_no") % len(weights) + 1).cast("int"))
    rows = sizes.withColumn("source_no",
                            F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) \
        .withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(max_copies)) \
        .withColumn("fills_at", F.col("cap") / F.col("weight"))
    level = (F.sum("source_size").over(everything) * float(share) - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))) \
        / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0)))
    rows = rows.withColumn("level", level)
    free = F.when(F.col("level") <= F.col("fills_at"), F.col("level"))
    rows = rows.withColumn("level", F.min_by("level", F.when(free.isNotNull(), F.col("fills_at"))).over(everything))
    return rows.select("source", "source_no", "source_size",
                       F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))).alias("target"))


def _draw(seed: int, level: int) -> Column:
    """A number in [0, 1) that only the document, the seed and the tree level decide."""
    return F.shiftrightunsigned(F.xxhash64(F.col("doc_id"), F.lit(seed), F.lit(level)), 11) / F.lit(float(2 ** 53))


def transfer(a: float, b: float, draw: float) -> tuple[float, float]:
    """Move mass between two fractions until one of them is 0 or 1; both keep their expected value."""
    total = a + b
    if total < 1:
        return (0.0, total) if draw * total < b else (total, 0.0)
    return (1.0, total - 1) if draw * (2 - total) < 1 - b else (total - 1, 1.0)


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Let the rows of each block meet in order; at most one row of a block stays fractional."""
    held: pa.RecordBatch | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
        if not table.num_rows:
            continue
        blocks = list(zip(*(table[c].to_pylist() for c in ("source_no", "size_class", "slot"))))
        part, draw = table["part"].to_pylist(), table["draw"].to_pylist()
        waiting = None
        for i, block in enumerate(blocks):
            if waiting is not None and blocks[waiting] != block:
                waiting = None
            if not SETTLED < part[i] < 1 - SETTLED:
                part[i] = float(round(part[i]))
            elif waiting is None:
                waiting = i
            else:
                part[waiting], part[i] = transfer(part[waiting], part[i], draw[i])
                left = [j for j in (waiting, i) if SETTLED < part[j] < 1 - SETTLED]
                for j in {waiting, i} - set(left):
                    part[j] = float(round(part[j]))
                waiting = left[0] if left else None
        column = table.schema.get_field_index("part")
        table = table.set_column(column, table.schema.field(column), pa.array(part, pa.float64()))
        held = None
        if waiting is not None and blocks[waiting] == blocks[-1]:
            held = table.slice(waiting, 1).to_batches()[0]
            table = pa.concat_tables([table.slice(0, waiting), table.slice(waiting + 1)])
        yield from table.to_batches()
    if held is not None:
        yield held


def _round(units: DataFrame, level: int, seed: int) -> DataFrame:
    block = ["source_no", "size_class", "slot"]
    rows = units.withColumn("draw", _draw(seed, level))
    return materialize(rows.repartition(*block).sortWithinPartitions(*block, "size", "doc_id").mapInArrow(_meet, UNIT),
                       f"mixing-level-{level}")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, max_copies: int = 2,
                seed: int = 0) -> DataFrame:
    """How often each document is taken so that sources come near their target words.

    Returns one row per row of ``docs``: doc_id, size (words), source_size,
    target (both of its source), copies and taken (size times copies). A null
    text has size 0; a null source is a source of its own; a source without
    words has target 0. No document is taken more than ``max_copies`` times. Rows
    that repeat an id are documents of their own.
    """
    return _mixed(keyed_rows(docs), weights, share, max_copies, seed).drop("file", "number")


def _mixed(keyed: DataFrame, weights: Sequence[float], share: float, max_copies: int, seed: int) -> DataFrame:
    """:func:`mix_sources` for keyed rows, with their file and number."""
    sizes = materialize(
        keyed.select("file", "number", F.col("row.doc_id").cast("long").alias("doc_id"), F.col("row.source").cast("string").alias("source"),
                     F.regexp_count(F.coalesce("row.text", F.lit("")), F.lit(WORD)).cast("long").alias("size"))
        .withColumn("size_class", F.floor(F.log2(F.col("size") + 1.0) * 4).cast("int")), "document-sizes")
    classes = sizes.groupBy("source", "size_class").agg(F.count("*").alias("n_docs"), F.sum("size").alias("words"))
    classes = materialize(classes, "size-classes")
    targets = source_targets(classes.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, max_copies)
    other = classes.select(F.col("source").alias("of"), F.col("size_class").alias("class"),
                           F.ceil(F.col("n_docs") / BLOCK).alias("slots"))
    plan = materialize(targets.join(other, F.col("source").eqNullSafe(F.col("of"))).drop("source"), "mixing-plan")

    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    units = sizes.join(plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("size_class") == F.col("class"))) \
        .withColumn("copies", F.floor(rate + SETTLED)) \
        .withColumn("part", F.greatest(F.lit(0.0), rate - F.col("copies"))) \
        .withColumn("slot", F.pmod(F.xxhash64("doc_id", F.lit(seed)), "slots")) \
        .withColumn("draw", F.lit(0.0)).select([c.split()[0] for c in UNIT.split(", ")])

    slots, level, settled = plan.agg(F.max("slots")).first()[0] or 1, 0, []
    open_part = (F.col("part") > 0) & (F.col("part") < 1)
    while True:
        rows = _round(units, level, seed)
        settled.append(rows.where(~open_part))
        units, level = rows.where(open_part), level + 1
        if slots > 1:
            slots = -(-slots // BLOCK)
            units = units.withColumn("slot", F.floor(F.col("slot") / BLOCK))
        elif slots == 1:
            slots = 0
            units = units.withColumn("size_class", F.lit(0))
        else:
            break
    settled.append(units.withColumn("part", (_draw(seed, level) < F.col("part")).cast("double")))
    rows = settled[0]
    for more in settled[1:]:
        rows = rows.unionByName(more)
    copies = F.col("copies") + F.col("part").cast("long")
    return rows.select("file", "number", "doc_id", "size", "source_size", "target", copies.alias("copies"),
                       (F.col("size") * copies).alias("taken"))


def take_mixture(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, max_copies: int = 2,
                 seed: int = 0) -> DataFrame:
    """The mixture itself: ``docs`` with each row repeated as often as :func:`mix_sources` takes it."""
    rows = keyed_rows(docs)
    copies = _mixed(rows, weights, share, max_copies, seed).select("file", "number", F.col("copies").alias("times"))
    return marked_rows(rows, copies, max_copies).where("times > 0") \
        .select("row", F.explode(F.sequence(F.lit(1), "times"))).select("row.*")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken from every document when sources weigh 5, 2, 1 in turn and share 150 % of all words."""
    return mix_sources(read_table(spark, data_dir, "documents")) \
        .select("doc_id", "size", "source_size", "target", "taken", "copies")
