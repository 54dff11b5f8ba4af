"""Writers of the job outputs.

Each output is a directory of part files written by the executors in
parallel; nothing is funnelled through one task. Writes replace what an
earlier run left, so re-running after a failure gives the same outputs.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tradeloom.functions import quoted, read_whole_int
from tradeloom.session import run_dir
from tradeloom.sources.tables import CSV_OPTIONS, read_csv_table

# The partition column that holds a record's year in outputs and landed copies.
YEAR = "file_year"

# A CSV file is read by one task, as its fields may hold line breaks. With at most so many
# rows in each, tasks read no more when a table grows.
CSV_ROWS = 100_000


def _out(dir_: str, name: str) -> str:
    return f"{dir_.rstrip('/')}/{name}"


def _write_csv(writer: DataFrameWriter, path: str) -> None:
    writer.options(**CSV_OPTIONS, maxRecordsPerFile=CSV_ROWS).csv(path)


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Write one table, replacing an earlier one at ``path``."""
    w = df.write.mode("overwrite")
    if fmt == "csv":
        _write_csv(w, path)
    else:
        w.format(fmt).save(path)
    return path


def write_indicators(indicators: DataFrame, out_dir: str, fmt: str = "parquet") -> str:
    """Write the labelled country-year table as ``WorldBank_Data``."""
    return write_table(indicators, _out(out_dir, "WorldBank_Data"), fmt)


def write_by_year(trade: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write records once, partitioned by their year, and read them back with it.

    The year is the period read as a whole number. A rebalance splits a hot year
    over several files and packs small ones, so that no year has a file per task.
    """
    rows = trade.withColumn(YEAR, read_whole_int("period")).hint("rebalance", YEAR)
    writer = rows.write.mode("overwrite").partitionBy(YEAR)
    if fmt == "csv":
        _write_csv(writer, path)
        return read_csv_table(trade.sparkSession, path, _ddl(rows))
    writer.format(fmt).save(path)
    return trade.sparkSession.read.schema(rows.schema).format(fmt).load(path)


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"{quoted(name)} {typ}" for name, typ in df.dtypes)


def years_in(by_year: DataFrame) -> list[int]:
    """The years of records partitioned by year, without unreadable ones."""
    return sorted(r[YEAR] for r in by_year.select(YEAR).where(f"{YEAR} IS NOT NULL").distinct().collect())


def write_years(by_year: DataFrame, paths: Mapping[int, str], fmt: str = "parquet") -> None:
    """Write each year's records to its own place, reading only that year's partition for it."""

    def write_year(year: int) -> None:
        write_table(by_year.where(F.col(YEAR) == year).drop(YEAR), paths[year], fmt)

    with ThreadPool(8) as pool:
        pool.map(write_year, paths)


def year_paths(out_dir: str, level: str, years: Iterable[int]) -> dict[int, str]:
    """Where each year's output is: ``UNComtrade_<level>_<year>``."""
    return {y: _out(out_dir, f"UNComtrade_{level}_{y}") for y in years}


def write_trade_by_year(
    trade: DataFrame, out_dir: str, level: str = "AG2", fmt: str = "parquet"
) -> dict[int, str]:
    """Write selected records as one output per year, before any partner filter.

    Only years with rows are written, and each replaces its own earlier output.
    Records that are partitioned by year already (:func:`write_by_year`) are read
    from there; others are laid out like that first. Returns the paths by year.
    """
    if YEAR not in trade.columns:
        trade = write_by_year(trade, f"{run_dir(trade.sparkSession, 'trade-by-year')}/records")
    paths = year_paths(out_dir, level, years_in(trade))
    write_years(trade, paths, fmt)
    return paths


def read_trade_by_year(spark: SparkSession, paths: Mapping[int, str]) -> DataFrame:
    """The per-year Parquet outputs together, with the year of each as ``file_year``."""
    year = F.regexp_extract("_metadata.file_path", r"_(-?\d+)/[^/]*$", 1).cast("int")
    return spark.read.parquet(*paths.values()).withColumn(YEAR, year)


def merged_path(out_dir: str, level: str) -> str:
    return _out(out_dir, f"UNComtrade_{level}_Merged")


def write_trade(trade: DataFrame, out_dir: str, level: str = "AG2", fmt: str = "parquet") -> DataFrame:
    """Write all selected records, after the partner filter, as ``UNComtrade_<level>_Merged``.

    The output is partitioned by year, so one year can be replaced or read without the
    others. Returns it read back, the year of each record as ``file_year``.
    """
    return write_by_year(trade.drop(YEAR), merged_path(out_dir, level), fmt)


def write_panel(panel: DataFrame, out_dir: str, fmt: str = "parquet") -> str:
    """Write the enriched panel as ``Merged_Trade_WB_CEPII``."""
    return write_table(panel, _out(out_dir, "Merged_Trade_WB_CEPII"), fmt)


def write_report(tables: Mapping[str, DataFrame], out_dir: str, fmt: str = "parquet") -> dict[str, str]:
    """Write each report table under its sheet name, sorted by its leading key.

    Report tables are small (one row per key, or per key and variable), so
    the sort is a cheap range shuffle of a summary, never of the facts.
    """
    out = {}
    for name, df in tables.items():
        keys = [c for c in ("reporterISO", "year", "cmdCode", "variable", "WB_Code") if c in df.columns]
        out[name] = write_table(df.orderBy(*keys) if keys else df, _out(out_dir, name), fmt)
    return out
