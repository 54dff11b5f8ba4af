"""Exact and approximate quartiles of grouped values.

Spark's exact ``percentile`` keeps every distinct value of a group in one
buffer, so a hot group (one year, one reporter) would have to fit in one
task. :func:`ranked_quantiles` range-partitions the distinct values with their
counts instead, so a hot group is spread over many partitions by value; running
counts within each partition and a small table of per-partition offsets give
every value its span of global ranks, and only the values at the wanted ranks
(two per quantile per group) are kept. Inputs of every size take this path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.operators.joins import counted_broadcast
from tradeloom.session import settle

QUARTILES = (0.25, 0.5, 0.75)

# percentile_approx accuracy: rank error at most n / accuracy.
APPROX_ACCURACY = 10_000


def approx_percentile_columns(
    values: Column, probs: Sequence[float], names: Sequence[str], accuracy: int = APPROX_ACCURACY
) -> list[Column]:
    """Quantile-sketch percentiles: each a value of the group within n/accuracy ranks."""
    arr = F.percentile_approx(values, [float(p) for p in probs], accuracy)
    return [arr.getItem(i).cast("double").alias(n) for i, n in enumerate(names)]


def ranked_quantiles(
    long: DataFrame,
    keys: Sequence[str],
    value: str = "value",
    probs: Sequence[float] = QUARTILES,
    names: Sequence[str] = ("p25", "p50", "p75"),
    partitions: int | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Exact interpolated quantiles per group, without holding a group in one task.

    For ``n`` non-NULL values and probability ``p`` the result is the value at
    position ``h = (n - 1) p`` of the ascending values, interpolated linearly
    between ranks ``floor(h)`` and ``ceil(h)``. Groups without values are
    absent from the result.

    Values are first counted per ``(group, value)`` (panel columns repeat the
    same indicator value for every record of a country-year), then the
    distinct values are range-partitioned and sorted, so a hot group is
    spread over many partitions by value. Running counts within each
    partition and a small table of per-partition offsets give every distinct
    value the span of global ranks it covers; only the values covering a
    wanted rank (two per quantile per group) are kept. With ``weight`` the
    input already holds one row per distinct value with its count.
    """
    keys = list(keys)
    spark = long.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    vals = long.select(*keys, F.col(value).cast("double").alias("_v"), *([F.col(weight).alias("_w")] if weight else []))
    vals = vals.where(F.col("_v").isNotNull())
    counts = vals if weight else vals.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_w"))
    # Written once, so that the partition each value sits in is fixed for both
    # the offset table and the ranking below.
    ordered = settle(counts.repartitionByRange(n_parts, *keys, "_v").withColumn("_pid", F.spark_partition_id().cast("long")))
    # Running count within one partition's share of a group: bounded by the
    # partition size however large the group is.
    local = Window.partitionBy("_pid", *keys).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked_local = ordered.withColumn("_upto", F.sum("_w").over(local))
    spans = ordered.groupBy("_pid", *keys).agg(F.sum("_w").alias("_cnt"))
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    spans = counted_broadcast(spans.withColumn("_start", F.coalesce(F.sum("_cnt").over(before), F.lit(0))))
    sizes = spans.groupBy(*keys).agg(F.sum("_cnt").alias("_n"))

    wanted = []
    for p in probs:
        h = (F.col("_n") - 1) * F.lit(float(p))
        wanted += [F.floor(h).cast("long"), F.ceil(h).cast("long")]
    targets = counted_broadcast(sizes.select(*keys, F.explode(F.array(*wanted)).alias("_rank")).distinct())

    # Global ranks covered by a distinct value: [_lo, _hi].
    spanned = ranked_local.join(spans.select("_pid", *keys, "_start"), ["_pid", *keys]).select(
        *keys,
        "_v",
        (F.col("_start") + F.col("_upto") - F.col("_w")).alias("_lo"),
        (F.col("_start") + F.col("_upto") - 1).alias("_hi"),
    )
    t = targets.select(*[F.col(k).alias(f"_t_{k}") for k in keys], "_rank")
    cond = None
    for k in keys:
        term = spanned[k] == t[f"_t_{k}"]
        cond = term if cond is None else cond & term
    cond = cond & (t["_rank"] >= spanned["_lo"]) & (t["_rank"] <= spanned["_hi"])
    picked = spanned.join(t, cond).select(*keys, "_rank", "_v")
    by_rank = picked.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("_rank", "_v"))).alias("_at"))
    out = by_rank.join(sizes, keys)
    cols = []
    for p, name in zip(probs, names):
        h = (F.col("_n") - 1) * F.lit(float(p))
        lo, hi = F.floor(h), F.ceil(h)
        v_lo = F.element_at("_at", lo.cast("long"))
        v_hi = F.element_at("_at", hi.cast("long"))
        d = h - lo
        cols.append((v_lo * (F.lit(1.0) - d) + v_hi * d).alias(name))
    return out.select(*keys, *cols)
