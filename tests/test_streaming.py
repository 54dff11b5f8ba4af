"""Streaming jobs give the batch result once every file is read, across restarts."""

import os

import pytest

from tests.compare import same_rows
from tradeloom.operators.trade import flatten_payloads, parse_payloads, payload_quarantine
from tradeloom.streaming import payloads as S
from pyspark.sql import functions as F


@pytest.fixture()
def landing(spark, data_dir, scratch):
    """Responses of the odd table set landed as several files, late ones first."""
    src = spark.read.parquet(os.path.join(data_dir, "odd", "trade_responses.parquet"))
    folder = os.path.join(scratch, "landing")
    ordered = src.orderBy(F.col("requested_at").desc())
    parts = ordered.withColumn("_part", F.pmod(F.xxhash64("response_id"), F.lit(5)))
    for i in range(5):
        parts.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part{i}"))
    files = []
    for i in range(5):
        d = os.path.join(folder, f"part{i}")
        files += [os.path.join(d, f) for f in os.listdir(d) if f.endswith(".parquet")]
    flat = os.path.join(scratch, "flat_landing")
    os.makedirs(flat)
    for j, f in enumerate(files):
        os.link(f, os.path.join(flat, f"batch{j}.parquet"))
    return src, flat


def test_stream_flatten_restart_without_loss_or_repeats(spark, landing, scratch):
    src, folder = landing
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    q = S.start_flatten_payloads(spark, folder, out, ckpt, max_files_per_trigger=2)
    q.awaitTermination()
    # A restart over the same landing with the same checkpoint adds nothing.
    q2 = S.start_flatten_payloads(spark, folder, out, ckpt, max_files_per_trigger=1)
    q2.awaitTermination()
    got = S.read_stream_output(spark, os.path.join(out, "records"))
    assert same_rows(flatten_payloads(src).collect(), got.select(*flatten_payloads(src).columns).collect())
    quarantined = S.read_stream_output(spark, os.path.join(out, "quarantine"))
    assert same_rows(payload_quarantine(src).collect(), quarantined.collect())


def test_stream_slice_counts(spark, landing, scratch):
    src, folder = landing
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    S.start_slice_coverage(spark, folder, out, ckpt, max_files_per_trigger=2).awaitTermination()
    S.start_slice_coverage(spark, folder, out, ckpt, max_files_per_trigger=2).awaitTermination()
    got = S.read_slice_counts(spark, out)
    parsed = parse_payloads(src)
    expected = parsed.groupBy("period", "reporterCode").agg(
        F.count(F.lit(1)).alias("responses"),
        F.sum(F.coalesce(F.size("records"), F.lit(0))).cast("long").alias("records"),
        F.count_if(F.col("reason").isNotNull()).cast("long").alias("empty_responses"),
    )
    assert same_rows(expected.collect(), got.select(*expected.columns).collect())


def test_stream_picks_up_new_files_after_a_stop(spark, landing, scratch):
    src, folder = landing
    files = sorted(os.listdir(folder))
    staged = os.path.join(scratch, "staged")
    os.makedirs(staged)
    for f in files[:2]:
        os.link(os.path.join(folder, f), os.path.join(staged, f))
    out, ckpt = os.path.join(scratch, "out2"), os.path.join(scratch, "ckpt2")
    S.start_flatten_payloads(spark, staged, out, ckpt, max_files_per_trigger=1).awaitTermination()
    first = S.read_stream_output(spark, os.path.join(out, "records")).count()
    # More responses land while the job is stopped; the restart reads only those.
    for f in files[2:]:
        os.link(os.path.join(folder, f), os.path.join(staged, f))
    S.start_flatten_payloads(spark, staged, out, ckpt, max_files_per_trigger=3).awaitTermination()
    got = S.read_stream_output(spark, os.path.join(out, "records"))
    expected = flatten_payloads(src)
    assert 0 < first < expected.count()
    assert same_rows(expected.collect(), got.select(*expected.columns).collect())
