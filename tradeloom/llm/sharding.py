"""Shards of near-equal bytes through fixed virtual slots.

Records are hashed into thousands of slots that never change. Bytes are summed per
slot, and a small table maps slots to shards. The table is stored in versions: a new
number of shards, or data that has grown unevenly, makes a new version that moves as
few slots as it can, and only records of moved slots change their shard.

Defined results: a null text has no bytes; every record counts one byte more than its
text, so empty ones are spread too; repeated rows share a slot; an empty table gives a
map whose slots are dealt evenly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 8192


def slot_of(*columns: Column | str, slots: int = SLOTS) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(slots)).cast("int")


def slot_bytes(records: DataFrame, slots: int = SLOTS) -> DataFrame:
    """vslot, bytes and rows of all slots, from records with vslot and size; unused slots have 0."""
    used = records.groupBy("vslot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    every = records.sparkSession.range(slots).select(F.col("id").cast("int").alias("vslot"))
    return every.join(used, "vslot", "left").select("vslot", F.coalesce("bytes", F.lit(0)).alias("bytes"), F.coalesce("rows", F.lit(0)).alias("rows"))


def assign_slots(slots: DataFrame, shards: int, current: DataFrame | None = None) -> DataFrame:
    """vslot and shard: the largest slots first, each to the shard with the fewest bytes.

    With ``current`` (vslot, shard), slots stay where they are, small ones first, as long
    as their shard holds no more than an even share; only the rest is dealt anew. The fold runs over
    the fixed number of slots, whatever the data's size.
    """
    if current is None:
        current = slots.select("vslot", F.lit(None).cast("int").alias("shard"))
    known = slots.join(current.withColumnRenamed("shard", "old"), "vslot", "left")
    even = F.sum("bytes").over(Window.partitionBy()) / shards
    upto = F.sum("bytes").over(Window.partitionBy("old").orderBy("bytes", "vslot"))
    known = known.withColumn("stays", F.coalesce((F.col("old") < shards) & (upto <= even), F.lit(False)))
    order = F.array_sort(F.collect_list(F.struct((~F.col("stays")).alias("moves"), (-F.col("bytes")).alias("key"), "vslot", "old")))
    loads = F.array_repeat(F.lit(0).cast("long"), shards)
    start = F.struct(loads.alias("loads"), F.array().cast("array<int>").alias("placed"))

    def deal(state: Column, slot: Column) -> Column:
        least = (F.array_position(state["loads"], F.array_min(state["loads"])) - 1).cast("int")
        to = F.when(slot["moves"], least).otherwise(slot["old"])
        added = F.transform(state["loads"], lambda load, i: F.when(i == to, load - slot["key"]).otherwise(load))
        return F.struct(added.alias("loads"), F.concat(state["placed"], F.array(to)).alias("placed"))

    dealt = known.agg(order.alias("slots")).select("slots", F.aggregate("slots", start, deal)["placed"].alias("placed"))
    return dealt.select(F.explode(F.arrays_zip("slots", "placed")).alias("x")).select("x.slots.vslot", F.col("x.placed").alias("shard"))


def write_map(slot_map: DataFrame, path: str, version: int) -> None:
    """Adds one version to the stored maps; earlier versions stay readable."""
    slot_map.coalesce(1).write.parquet(f"{path}/version={version}")


def read_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    return spark.read.parquet(f"{path}/version={version}")


def shard_records(records: DataFrame, slots: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Adds shard and position (from 0 without gaps in each shard) to records with vslot and size.

    Positions are counted inside a slot and start where the shard's earlier slots end,
    so no task sees more than some slots. The map has a fixed number of rows and is broadcast.
    """
    earlier = Window.partitionBy("shard").orderBy("vslot").rowsBetween(Window.unboundedPreceding, -1)
    starts = slots.join(slot_map, "vslot").select("vslot", "shard", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start"))
    inside = F.row_number().over(Window.partitionBy("vslot").orderBy("doc_id", "size")) - 1
    return records.withColumn("inside", inside).join(F.broadcast(starts), "vslot").withColumn("position", F.col("start") + F.col("inside")).drop("inside", "start")
