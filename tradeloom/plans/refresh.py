"""Bringing written trade outputs up to date with newly landed responses.

Outputs are the per-year ones and the merged one. A journal beside them holds, for every
refresh, the records of the years that it changes and the slices answered so far. A
refresh first completes its journal entry, then writes the outputs from it, and then marks
the entry as finished. One that was stopped in between is repeated from its entry by the
next call, so a rerun gives the same outputs wherever the stop came.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeloom.functions import read_whole_int
from tradeloom.operators.joins import counted_broadcast
from tradeloom.operators.trade import EXTRACT_FIELDS, filter_partners
from tradeloom.session import run_dir, settle
from tradeloom.sources.files import mark, names_in, remove
from tradeloom.sources.sinks import (
    YEAR,
    merged_path,
    write_by_year,
    write_table,
    write_trade,
    write_trade_by_year,
    write_years,
    year_paths,
    years_in,
)

SLICE = [YEAR, "reporterCode"]
RECORDS = ", ".join(f"{name} {typ}" for name, typ in EXTRACT_FIELDS)
ANSWERS = f"{YEAR} int, reporterCode string, requested_at timestamp_ntz, response_id bigint"


def response_order() -> Column:
    """Newer responses come later: by request time, then by number."""
    return F.struct("requested_at", "response_id")


class Journal:
    """The numbered entries beside the outputs of one product level."""

    def __init__(self, spark: SparkSession, out_dir: str, level: str):
        self.spark = spark
        self.folder = f"{out_dir.rstrip('/')}/_UNComtrade_{level}_Refreshes"
        self.numbers = sorted(int(n) for n in names_in(spark, self.folder))
        complete = (n for n in reversed(self.numbers) if "complete" in names_in(spark, f"{self.folder}/{n}"))
        last = next(complete, None)
        self.last = None if last is None else f"{self.folder}/{last}"

    def next(self) -> str:
        return f"{self.folder}/{self.numbers[-1] + 1 if self.numbers else 0}"

    def answers(self) -> DataFrame:
        """The newest response behind each slice, as far as responses have answered it."""
        if self.last is None:
            return self.spark.createDataFrame([], ANSWERS)
        return self.spark.read.schema(ANSWERS).parquet(f"{self.last}/answers")

    def stopped(self) -> bool:
        """Whether the outputs may lack some of the last entry's records."""
        return self.last is not None and "finished" not in names_in(self.spark, self.last)


def write_trade_outputs(selected: DataFrame, out_dir: str, level: str = "AG2", partners=None, fmt: str = "parquet") -> DataFrame:
    """Write the merged and the per-year outputs anew; returns the selected records, read back.

    Without a partner filter the merged output holds all selected records, so the per-year
    outputs are read from it; else a working copy serves both. An output that would get no
    rows stays as it was. Later refreshes start from these outputs.
    """
    spark = selected.sparkSession
    if partners is None and fmt == "parquet" and not selected.isEmpty():
        rows = write_trade(selected, out_dir, level)
    else:
        rows = write_by_year(selected, f"{run_dir(spark, 'selected')}/records")
        merged = filter_partners(rows, partners)
        if not merged.isEmpty():
            write_trade(merged, out_dir, level, fmt)
    write_trade_by_year(rows, out_dir, level, fmt)
    entry = Journal(spark, out_dir, level).next()
    write_table(spark.createDataFrame([], ANSWERS), f"{entry}/answers")
    mark(spark, f"{entry}/finished")
    mark(spark, f"{entry}/complete")
    return rows.drop(YEAR)


def newest_answers(records: DataFrame, answered: DataFrame) -> DataFrame:
    """The newest response of each slice among ``records``, where newer than the one that answered it before."""
    found = records.where(F.col(YEAR).isNotNull()).groupBy(*SLICE).agg(F.max(response_order()).alias("new"))
    newer = found.join(answered.select(*SLICE, response_order().alias("old")), SLICE, "left").where("old IS NULL OR new > old")
    return newer.select(*SLICE, "new.requested_at", "new.response_id")


def refresh_trade(spark: SparkSession, out_dir: str, records: DataFrame, level: str = "AG2", partners=None) -> DataFrame:
    """Replace the slices that newly landed responses answer; returns the merged output.

    ``records`` are selected records of responses: an extract's columns, ``response_id`` and
    ``requested_at``. A slice is a year and reporter code. The newest response with records
    for a slice replaces all earlier rows of it; an older one, or one without records,
    changes nothing, whenever it lands. Only years with such slices are rewritten.
    """
    journal = Journal(spark, out_dir, level)
    if journal.stopped():
        write_entry(spark, journal.last, out_dir, level, partners)
    dated = settle(records.withColumn(YEAR, read_whole_int("period")))
    answered = journal.answers()
    new = counted_broadcast(newest_answers(dated, answered))
    years = years_in(new)
    if years:
        entry = journal.next()
        fresh = dated.join(new, [*SLICE, "requested_at", "response_id"], "left_semi")
        kept = read_years(spark, out_dir, level, years).join(new, SLICE, "left_anti")
        columns = [YEAR, *(name for name, _ in EXTRACT_FIELDS)]
        rows = kept.select(*columns).unionByName(fresh.select(*columns))
        rows.hint("rebalance", YEAR).write.partitionBy(YEAR).parquet(f"{entry}/records")
        latest = Window.partitionBy(*SLICE).orderBy(response_order().desc())
        answers = answered.unionByName(new).withColumn("place", F.row_number().over(latest)).where("place = 1")
        write_table(answers.drop("place"), f"{entry}/answers")
        mark(spark, f"{entry}/complete")
        write_entry(spark, entry, out_dir, level, partners)
        remove(spark, f"{entry}/records")
    return spark.read.schema(f"{RECORDS}, {YEAR} int").parquet(merged_path(out_dir, level)).drop(YEAR)


def read_years(spark: SparkSession, out_dir: str, level: str, years: list[int]) -> DataFrame:
    """The written records of some years, as far as there are outputs of them."""
    written = set(names_in(spark, out_dir))
    paths = [p for p in year_paths(out_dir, level, years).values() if p.rsplit("/", 1)[1] in written]
    rows = spark.read.schema(RECORDS).parquet(*paths) if paths else spark.createDataFrame([], RECORDS)
    return rows.withColumn(YEAR, read_whole_int("period"))


def write_entry(spark: SparkSession, entry: str, out_dir: str, level: str, partners) -> None:
    """Write the outputs of a journal entry's years from its records, once more if need be."""
    rows = spark.read.schema(f"{RECORDS}, {YEAR} int").parquet(f"{entry}/records")
    years = years_in(rows)
    write_years(rows, year_paths(out_dir, level, years))
    write_years(filter_partners(rows, partners), {y: f"{merged_path(out_dir, level)}/{YEAR}={y}" for y in years})
    mark(spark, f"{entry}/finished")
