"""The set of landed tables a run reads."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tradeloom.functions.text import in_list
from tradeloom.sources.builtin_codes import builtin_code_table
from tradeloom.sources.sinks import YEAR, write_by_year
from tradeloom.sources.tables import (
    TABLE_SCHEMAS,
    find_table,
    read_country_codes,
    read_csv_table,
    read_gravity,
    read_indicator_catalog,
    table_path,
)

# A copy of the landed records partitioned by year, read instead of them where present.
BY_YEAR = "trade_flows_by_year"

# The optional sources and the columns without which each is of no use.
OPTIONAL_SOURCES = {
    "country_codes": ("ISO3", "CountryCode"),
    "gravity_pairs": ("iso3_o", "iso3_d"),
    "indicator_obs": ("economy", "time", "series", "value"),
    "indicator_catalog": ("ID", "Description"),
    "trade_responses": ("response_id", "payload"),
}


class TradeTables:
    """Landed inputs of a run, opened on first use.

    Sources are Parquet or CSV. Optional ones are ``None`` when absent; without a
    ``code_overrides`` table the standard reporter codes are the built-in overlay.
    Opening a table plans its scan but reads no data. A table passed by name is
    taken instead of the landed one, and ``None`` leaves that one out.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, **given: DataFrame | None):
        self.spark = spark
        self.tables_dir = tables_dir
        self.given = given

    def _opt(self, name: str, reader=None) -> DataFrame | None:
        if name in self.given:
            return self.given[name]
        path = find_table(self.spark, self.tables_dir, name)
        if path is None:
            return None
        if reader is not None:
            return reader(self.spark, path)
        schema = TABLE_SCHEMAS[name]
        return read_csv_table(self.spark, path, schema) if path.endswith(".csv") else self.spark.read.schema(schema).parquet(path)

    @cached_property
    def trade_flows(self) -> DataFrame | None:
        return self._opt("trade_flows")

    def flows_of(self, years: Iterable[int] | None, every_column: bool = False) -> DataFrame | None:
        """Landed records that may belong to ``years``.

        Where the copy partitioned by year is present, only those years' partitions are
        read; else all records are. ``every_column`` finds the columns in the files, which
        may differ from one another, instead of taking the known ones.
        """
        name = BY_YEAR if "trade_flows" not in self.given and find_table(self.spark, self.tables_dir, BY_YEAR) else "trade_flows"
        if every_column and name not in self.given:
            flows = self.spark.read.option("mergeSchema", True).parquet(table_path(self.tables_dir, name))
        elif name == BY_YEAR:
            flows = self.spark.read.schema(f"{TABLE_SCHEMAS['trade_flows']}, {YEAR} int").parquet(table_path(self.tables_dir, BY_YEAR))
        else:
            return self.trade_flows
        if name != BY_YEAR:
            return flows
        return (flows if years is None else flows.where(in_list(YEAR, sorted({int(y) for y in years})))).drop(YEAR)

    @cached_property
    def trade_responses(self) -> DataFrame | None:
        return self._opt("trade_responses")

    @cached_property
    def indicator_obs(self) -> DataFrame | None:
        return self._opt("indicator_obs")

    @cached_property
    def code_overrides(self) -> DataFrame:
        """The built-in code overlay: the ``code_overrides`` table, else the standard codes."""
        table = self._opt("code_overrides")
        return table if table is not None else builtin_code_table(self.spark)

    @cached_property
    def country_codes(self) -> DataFrame | None:
        return self._opt("country_codes", read_country_codes)

    @cached_property
    def gravity_pairs(self) -> DataFrame | None:
        return self._opt("gravity_pairs", read_gravity)

    @cached_property
    def indicator_catalog(self) -> DataFrame | None:
        return self._opt("indicator_catalog", read_indicator_catalog)


def load_tables(spark: SparkSession, tables_dir: str) -> TradeTables:
    """The landed tables in ``tables_dir``."""
    return TradeTables(spark, tables_dir)


def land_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add to a folder of tables the copy of its trade records that is partitioned by year.

    Runs over some of the years then read only those. The copy is made anew each time
    and must be renewed when records are landed.
    """
    return write_by_year(load_tables(spark, tables_dir).trade_flows, table_path(tables_dir, BY_YEAR))


def source_problems(tables: TradeTables) -> list[tuple[str, str]]:
    """Each optional source that is missing or lacks a column it needs, and what is wrong with it."""
    found = []
    for name, needed in OPTIONAL_SOURCES.items():
        table = getattr(tables, name)
        lacking = [] if table is None else [c for c in needed if c not in table.columns]
        if table is None:
            found.append((name, "missing"))
        elif lacking:
            found.append((name, "lacks " + ", ".join(lacking)))
    return found
