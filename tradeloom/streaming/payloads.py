"""Streaming versions of payload flattening and slice coverage.

Raw responses land as files in a folder; a file stream source picks up new
files and the checkpoint records which files each micro-batch took. Every
micro-batch writes its output to a folder named after its batch id, in
overwrite mode, so a batch replayed after a failure replaces its own output
instead of adding to it: the outputs hold each row exactly once whatever the
batch split, arrival order or restarts.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradeloom.operators.trade import parse_payloads, quarantine_of, records_of

BATCH = "batch_id"


def response_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw responses as a stream over a landing folder of Parquet files.

    ``source`` may also name one Parquet file; the stream then watches the
    file's folder for that name only.
    """
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    folder, name = _folder_and_glob(spark, source)
    if name is not None:
        reader = reader.option("pathGlobFilter", name)
    return reader.parquet(folder)


def _folder_and_glob(spark: SparkSession, source: str) -> tuple[str, str | None]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(path).isDirectory():
        return source, None
    return path.getParent().toString(), path.getName()


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{BATCH}={int(batch_id)}"


def start_flatten_payloads(
    spark: SparkSession,
    source: str,
    out_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Flatten responses into ``<out>/records`` and quarantine the rest in ``<out>/quarantine``.

    With ``available_now`` the query drains what has landed and stops;
    otherwise it keeps running and picks up new files as they arrive.
    """
    records_root = f"{out_dir.rstrip('/')}/records"
    quarantine_root = f"{out_dir.rstrip('/')}/quarantine"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_payloads(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            records_of(parsed).write.mode("overwrite").parquet(_batch_path(records_root, batch_id))
            quarantine_of(parsed).write.mode("overwrite").parquet(_batch_path(quarantine_root, batch_id))
        finally:
            parsed.unpersist()

    w = (
        response_stream(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def read_stream_output(spark: SparkSession, root: str) -> DataFrame:
    """A streamed output folder as one table, without the batch id."""
    return spark.read.parquet(root).drop(BATCH)


def start_slice_coverage(
    spark: SparkSession,
    source: str,
    out_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Running counts of responses, records and empty responses per requested slice.

    A stateful streaming aggregation keyed by ``(period, reporterCode)``: the
    state holds one row per slice, so it is bounded by years times reporters
    however many responses arrive. No watermark is set, because every
    response counts however late it is. Each micro-batch appends the slices
    it changed under ``<out>/counts``; :func:`read_slice_counts` takes the
    latest value per slice.
    """
    counts_root = f"{out_dir.rstrip('/')}/counts"
    parsed = parse_payloads(response_stream(spark, source, max_files_per_trigger))
    per_slice = parsed.groupBy("period", "reporterCode").agg(
        F.count(F.lit(1)).alias("responses"),
        F.sum(F.coalesce(F.array_size("records"), F.lit(0))).cast("long").alias("records"),
        F.count_if(F.col("reason").isNotNull()).cast("long").alias("empty_responses"),
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(counts_root, batch_id))

    w = (
        per_slice.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def read_slice_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest counts per slice from the streamed updates."""
    updates = spark.read.parquet(f"{out_dir.rstrip('/')}/counts")
    latest = [F.max_by(c, BATCH).alias(c) for c in ("responses", "records", "empty_responses")]
    return updates.groupBy("period", "reporterCode").agg(*latest)
