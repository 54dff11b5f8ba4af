"""The list of requests to repeat, kept up to date while responses land.

A slice (requested period and reporter code) is on the list while its newest response
brought no records. What must be remembered of a slice is its newest success and the
failures since, for a late success may still answer some of them. Each micro-batch adds
its responses to what the batch before it left, and writes both the new memory and
the list to folders named after the batch. A batch that is repeated after a stop starts from
the same memory and replaces its own folders, so no response is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradeloom.operators.trade import parse_payloads
from tradeloom.sources.files import names_in
from tradeloom.streaming.payloads import response_stream

SLICE = ("period", "reporterCode")
MEMORY = "period string, reporterCode string, requested_at timestamp_ntz, response_id bigint, reason string"


def still_open(responses: DataFrame) -> DataFrame:
    """Of each slice, its newest success (``reason`` is NULL) and the failures after it."""
    order = F.struct("requested_at", "response_id")
    newest_success = F.max(F.when(F.col("reason").isNull(), order)).over(Window.partitionBy(*SLICE))
    return responses.withColumn("success", newest_success).where(F.col("success").isNull() | (order >= F.col("success"))).drop("success")


def retry_list(memory: DataFrame) -> DataFrame:
    """One row per slice with failures after its newest success, described by the newest."""
    failed = F.col("reason").isNotNull()
    newest = F.max(F.when(failed, F.struct("requested_at", "response_id", "reason")))
    slices = memory.groupBy(*SLICE).agg(newest.alias("newest"), F.count_if(failed).alias("failures"), F.bool_or(~failed).alias("answered"))
    return slices.where("failures > 0").select(*SLICE, "newest.reason", F.col("newest.requested_at").alias("last_requested_at"), "failures", "answered")


def start_retry_queue(
    spark: SparkSession,
    source: str,
    out_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Follow a landing folder of responses; :func:`read_retry_queue` gives the present list.

    With ``available_now`` the query takes what has landed and stops.
    """
    root = out_dir.rstrip("/")

    def update(batch: DataFrame, batch_id: int) -> None:
        new = parse_payloads(batch, [*SLICE, "requested_at", "response_id"]).drop("records")
        if batch_id > 0:
            new = new.unionByName(spark.read.schema(MEMORY).parquet(f"{root}/memory/{batch_id - 1}"))
        still_open(new).write.mode("overwrite").parquet(f"{root}/memory/{batch_id}")
        retry_list(spark.read.schema(MEMORY).parquet(f"{root}/memory/{batch_id}")).write.mode("overwrite").parquet(f"{root}/lists/{batch_id}")

    writer = response_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()


def read_retry_queue(spark: SparkSession, out_dir: str) -> DataFrame:
    """The list as the last finished batch left it."""
    lists = f"{out_dir.rstrip('/')}/lists"
    done = [int(n) for n in names_in(spark, lists) if "_SUCCESS" in names_in(spark, f"{lists}/{n}")]
    return spark.read.parquet(f"{lists}/{max(done)}")
