"""Reading landed tables from a folder of Parquet (or CSV) files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.operators.gravity import null_text_tokens
from tradeloom.sources.files import path_exists


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named table inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


# Column layouts of the landed tables whose columns are known in advance.
# Reading with a declared schema skips the footer-inference job, and a
# column a file lacks reads as NULL.
TABLE_SCHEMAS = {
    "trade_flows": (
        "period string, typeCode string, freqCode string, reporterCode string, reporterISO string, "
        "reporterDesc string, flowCode string, partnerCode string, partnerISO string, partnerDesc string, "
        "partner2Code string, clCode string, cmdCode string, cmdDesc string, customsCode string, "
        "motCode string, qtyUnitCode string, quantity double, netWgt double, trade_value double, "
        "isReported boolean, fetched_at timestamp_ntz"
    ),
    "trade_responses": "response_id bigint, period string, reporterCode string, requested_at timestamp_ntz, payload string",
    "indicator_obs": "economy string, time string, series string, value double",
    "code_overrides": "ISO3 string, CountryCode string",
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed Parquet table by name, with its declared schema when known."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def find_table(spark: SparkSession, tables_dir: str, name: str) -> str | None:
    """Where an optional table is: ``<name>.parquet``, else ``<name>.csv``, else nowhere."""
    paths = [table_path(tables_dir, name), f"{tables_dir.rstrip('/')}/{name}.csv"]
    return next((p for p in paths if path_exists(spark, p)), None)


# Stands for NULL while a CSV file is read, as an empty text is a value of its own.
_CSV_NULL = "\x00"

# How CSV files are written and read: UTF-8, a header, text in double quotes where it
# needs them, quotes doubled, nothing between the commas for NULL, no value trimmed.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def read_csv_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A CSV file or a folder of them, read with the given columns, text exactly as written.

    Fields may hold line breaks, so a file is read by one task: large tables should lie in
    many files, as this library writes them. Columns are matched by the order of the header.
    """
    options = {**CSV_OPTIONS, "multiLine": "true", "nullValue": _CSV_NULL, "emptyValue": "", "mode": "FAILFAST"}
    return spark.read.schema(schema).options(**options).csv(path)


def _text_csv(spark: SparkSession, path: str, line_breaks: bool = False) -> DataFrame:
    """A CSV file read with every field as text, nothing inferred or trimmed.

    Quotes inside a quoted field are doubled. With ``line_breaks`` quoted fields may
    hold line breaks; each file is then read by one task, so this is for small files.

    File order is kept as ``row_id``: the file, the split offset and the row's
    increasing id within its split. Spark does not read splits in file order,
    so this struct, not a plain counter, is what orders the rows.
    """
    df = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("escape", '"')
        .option("multiLine", line_breaks)
        .option("nullValue", None)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    order = F.struct(
        F.col("_metadata.file_path"),
        F.col("_metadata.file_block_start"),
        F.monotonically_increasing_id(),
    )
    return df.select(order.alias("row_id"), *[F.col(f"`{c}`") for c in df.columns])


def read_text_table(spark: SparkSession, path: str, line_breaks: bool = False) -> DataFrame:
    """Read a table whose fields are text, from Parquet or a ``.csv`` file or folder."""
    if path.rstrip("/").endswith((".csv", "_csv")):
        return _text_csv(spark, path, line_breaks)
    return spark.read.parquet(path)


def read_gravity(spark: SparkSession, path: str) -> DataFrame:
    """The directed pair-attribute source as text, with file order as ``row_id``.

    Values stay exactly as stored; only whole-value missing markers (``NA``,
    ``NaN``, the empty string and the like) become NULL.
    """
    raw = read_text_table(spark, path)
    cols = [F.col(c) if c == "row_id" else F.col(c).cast("string").alias(c) for c in raw.columns]
    return null_text_tokens(raw.select(*cols))


def _text_columns(raw: DataFrame, *names: str) -> DataFrame:
    """``row_id`` and those of the named columns that the source has, as text.

    A column that is missing stays missing: whoever uses the table must see that it is broken.
    """
    return raw.select("row_id", *[F.col(c).cast("string").alias(c) for c in names if c in raw.columns])


def read_country_codes(spark: SparkSession, path: str) -> DataFrame:
    """The user's ISO3 to numeric-code mapping as text, exactly as stored, in file order."""
    return _text_columns(read_text_table(spark, path, line_breaks=True), "ISO3", "CountryCode")


def read_indicator_catalog(spark: SparkSession, path: str) -> DataFrame:
    """The indicator series list (``ID``, ``Description``) as stored, in file order."""
    return _text_columns(read_text_table(spark, path, line_breaks=True), "ID", "Description")
