"""Refreshed outputs: newest answers win in any order, other years keep their files, stops do no harm."""

import os

import pytest
from pyspark.sql import functions as F

from tradeloom.operators import trade
from tradeloom.plans import refresh

COLUMNS = (("response_id", "bigint"), ("requested_at", "timestamp_ntz"), *trade.EXTRACT_FIELDS)


def records(spark, rows):
    """Made-up records: response number, its time, period, reporter and value."""
    df = spark.createDataFrame(rows, "response_id long, t string, period string, reporterCode string, trade_value double")
    return trade.conform(df.withColumn("requested_at", F.col("t").cast("timestamp_ntz")), COLUMNS)


def earlier(spark):
    return trade.conform(records(spark, [(0, None, "2014", "004", 1.0), (0, None, "2015", "004", 2.0), (0, None, "2015", "008", 3.0), (0, None, "2015", "008", 3.0)]), trade.EXTRACT_FIELDS)


ANSWERS = [
    (5, "2024-01-02", "2015", "004", 20.0),
    (5, "2024-01-02", "2015", "004", 20.0),
    (6, "2024-01-01", "2015", "004", 99.0),
    (7, "2024-01-02", "2016.0", "012", 30.0),
]
REFRESHED = [("2014", "004", 1.0), ("2015", "004", 20.0), ("2015", "004", 20.0), ("2015", "008", 3.0), ("2015", "008", 3.0), ("2016.0", "012", 30.0)]


def content(df):
    return sorted((r.period, r.reporterCode, r.trade_value) for r in df.collect())


def per_year(spark, out):
    years = [p for p in os.listdir(out) if p.startswith("UNComtrade_AG2_2")]
    return sorted(x for p in years for x in content(spark.read.parquet(f"{out}/{p}")))


def files(folder):
    return {f: os.stat(os.path.join(folder, f)).st_mtime_ns for f in os.listdir(folder)}


@pytest.mark.parametrize("order", [[ANSWERS], [ANSWERS[:2], ANSWERS[2:]], [ANSWERS[3:], ANSWERS[2:3], ANSWERS[:2]]])
def test_any_order_of_arrival_gives_the_same(spark, scratch, order):
    refresh.write_trade_outputs(earlier(spark), scratch)
    untouched = files(f"{scratch}/UNComtrade_AG2_2014")
    for rows in order:
        merged = refresh.refresh_trade(spark, scratch, records(spark, rows))
    assert content(merged) == REFRESHED == per_year(spark, scratch)
    assert merged.columns == [c for c, _ in trade.EXTRACT_FIELDS]
    assert files(f"{scratch}/UNComtrade_AG2_2014") == untouched
    before = files(f"{scratch}/UNComtrade_AG2_2015")
    again = refresh.refresh_trade(spark, scratch, records(spark, ANSWERS))
    assert content(again) == REFRESHED and files(f"{scratch}/UNComtrade_AG2_2015") == before


def test_no_new_records_write_nothing(spark, scratch):
    refresh.write_trade_outputs(earlier(spark), scratch)
    before = {f: files(f"{scratch}/{f}") for f in os.listdir(scratch)}
    refresh.refresh_trade(spark, scratch, records(spark, ANSWERS).limit(0))
    assert {f: files(f"{scratch}/{f}") for f in os.listdir(scratch)} == before


def test_a_stopped_refresh_is_finished_by_the_next(spark, scratch, monkeypatch):
    refresh.write_trade_outputs(earlier(spark), scratch)
    wrote = refresh.write_years

    def stop_after_the_first(rows, paths, fmt="parquet"):
        wrote(rows, {y: p for y, p in paths.items() if y == 2015}, fmt)
        raise KeyboardInterrupt

    monkeypatch.setattr(refresh, "write_years", stop_after_the_first)
    with pytest.raises(KeyboardInterrupt):
        refresh.refresh_trade(spark, scratch, records(spark, ANSWERS))
    monkeypatch.setattr(refresh, "write_years", wrote)
    merged = refresh.refresh_trade(spark, scratch, records(spark, ANSWERS))
    assert content(merged) == REFRESHED == per_year(spark, scratch)


def test_partners_are_filtered_in_the_merged_output_only(spark, scratch):
    rows = earlier(spark).withColumn("partnerISO", F.when(F.col("reporterCode") == "008", "THA"))
    refresh.write_trade_outputs(rows, scratch, partners=["THA"])
    merged = refresh.refresh_trade(spark, scratch, records(spark, ANSWERS), partners=["THA"])
    assert content(merged) == [("2015", "008", 3.0)] * 2
    assert per_year(spark, scratch) == REFRESHED
