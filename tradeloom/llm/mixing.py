"""Mixing sources to target weights by systematic sampling.

Every document of a source is expected as many times in the mix as the source's
target exceeds its size. The expected copies are summed along the source, one random
offset is added, and a document is emitted once for every whole number that its
stretch of the sum crosses. Documents are ordered by size, so each size class is
taken in proportion and the words taken come near the target.

The running sum is made in two steps: documents are dealt to small cells of a source
(size class and hash), cells are summed up in order, and only positions inside a cell
are counted row by row. A source with a third of all rows is thus spread over
thousands of cells.

Defined results: a null text has size 0; null is a source of its own; a source whose
documents are all empty has target 0 and is not taken; equal rows are numbered in any
order, which gives the same result; reruns give the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HASHES_PER_CLASS = 64


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, max_copies: int = 3) -> DataFrame:
    """Shares the total size among sources by weight, none above ``max_copies`` times its own size.

    ``sizes`` has one row per source: source, source_size, weight (above 0). What a
    full source cannot take is shared again by weight. Sources fill up in the order of
    size per weight, so running sums give the level at which no source is above its limit.
    """
    limit = F.col("source_size") * max_copies
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    level = left / F.sum("weight").over(onward)
    open_level = F.max(F.when(F.col("level") * F.col("weight") <= limit, F.col("level"))).over(Window.partitionBy())
    target = F.least(limit.cast("double"), F.coalesce("open_level", F.lit(float("inf"))) * F.col("weight"))
    return sizes.withColumn("level", level).withColumn("open_level", open_level).select("source", "source_size", target.alias("target"))


def cycle_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """Adds weight 1, 2, ... ``cycle`` and again from 1, by source name, null last."""
    return sources.withColumn("weight", (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % cycle + 1)


def plan_mix(docs: DataFrame, weights=cycle_weights, max_copies: int = 3, seed: int = 1) -> DataFrame:
    """Each row of ``docs`` as struct ``doc`` with size, source_size, target and copies.

    ``docs`` has doc_id, text and source; ``weights`` adds a column weight to a table
    of sources. Multiply copies by size for the words taken.
    """
    rows = docs.select(F.struct("*").alias("doc"), docs["source"].alias("source"), word_count(docs["text"]).alias("size"), F.xxhash64(docs["doc_id"], docs["text"]).alias("hash"))
    rows = rows.withColumn("cell", F.floor(F.log2(F.col("size") + 1) * 16) * HASHES_PER_CLASS + F.pmod("hash", F.lit(HASHES_PER_CLASS)))
    cells = rows.groupBy("source", "cell").agg(F.count("*").alias("rows"), F.sum("size").alias("size"))
    earlier = Window.partitionBy("source").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = cells.select("source", "cell", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start"))
    targets = source_targets(weights(cells.groupBy("source").agg(F.sum("size").alias("source_size"))), max_copies)

    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0).cast("decimal(18,12)").alias("rate")
    offset = (F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1_000_000)) / 1_000_000).cast("decimal(7,6)").alias("offset")
    targets = targets.select(F.col("source").alias("of"), "source_size", "target", rate, offset)
    starts = starts.join(targets, F.col("source").eqNullSafe(F.col("of"))).select("of", F.col("cell").alias("in_cell"), "start", "source_size", "target", "rate", "offset")
    inside = Window.partitionBy("source", "cell").orderBy("size", "hash")
    placed = rows.withColumn("place", F.row_number().over(inside))
    place = (F.col("start") + F.col("place")).cast("decimal(18,0)")
    crossed = F.floor(place * F.col("rate") + F.col("offset")) - F.floor((place - 1) * F.col("rate") + F.col("offset"))
    joined = placed.join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("cell") == F.col("in_cell")))
    return joined.select("doc", "size", "source_size", "target", crossed.cast("int").alias("copies"))


def mix_sources(docs: DataFrame, weights=cycle_weights, max_copies: int = 3, seed: int = 1) -> DataFrame:
    """The mix itself: every document as often as it is taken, with all its columns."""
    plan = plan_mix(docs, weights, max_copies, seed).where("copies > 0")
    return plan.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")
