"""Positions in a global order without gathering the rows in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.session import settle

_PID_SHIFT = 33  # monotonically_increasing_id keeps the partition index above bit 33


def global_positions(df: DataFrame, order: str, name: str = "position", partitions: int | None = None) -> DataFrame:
    """Add the 1-based position of each row in ascending ``order``.

    The rows are range-partitioned and sorted within each partition, so the
    sort is spread over many tasks. Each partition's row count (one number per
    partition) gives its starting offset; a row's position is that offset
    plus its place within the partition. Ties get consecutive positions.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = settle(
        df.repartitionByRange(n_parts, order)
        .sortWithinPartitions(order)
        .withColumn("_rid", F.monotonically_increasing_id())
        .withColumn("_pid", F.shiftright("_rid", _PID_SHIFT))
    )
    spans = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"), F.min("_rid").alias("_first")).collect()
    start, offsets = 0, []
    for r in sorted(spans, key=lambda r: r["_pid"]):
        offsets.append((r["_pid"], start, r["_first"]))
        start += r["_cnt"]
    table = spark.createDataFrame(offsets, "_pid long, _start long, _first long")
    pos = (F.col("_start") + F.col("_rid") - F.col("_first") + 1).cast("int")
    return ordered.join(F.broadcast(table), "_pid").select(pos.alias(name), *[F.col(c) for c in df.columns])
