"""A content-addressed web archive.

Payload bytes are stored once, under their SHA-256; the exact header of every WARC
record is stored apart, with the digest of its payload. Reading joins the two and gives
back each original record; a payload whose bytes do not match its digest stops the job.
Among records with equal payloads, that with the largest page_id is the response and
the others are revisits that refer to it.

Defined results: null html is an empty payload; repeated rows give repeated records,
with one stored payload; a null page_id is smaller than any other. The records of a payload
that very many pages share are not brought together: each task is told which is the response.
"""

from __future__ import annotations

from datetime import UTC, datetime

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tradeloom.llm.frequent import join_counted
from tradeloom.llm.stored import stored


def base32_sha1(payload: Column) -> Column:
    """Upper-case base32 of the SHA-1: every five hexadecimal digits are four of base 32."""
    digits = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digits, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.upper(F.concat(*parts)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


#: Says of a revisit that its payload is the same, byte by byte.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def write_archive(pages: DataFrame, path: str, captured: datetime | None = None) -> None:
    """Writes payloads and records of pages (page_id, url, html) below ``path``."""

    @F.pandas_udf(BinaryType())
    def pack(payloads: pd.Series) -> pd.Series:
        return payloads.map(zstandard.ZstdCompressor(level=3).compress)

    payload = F.coalesce(pages["html"], F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", F.unhex(F.sha2(payload, 256)).alias("digest"), payload.alias("payload"))
    once = rows.select("digest", pack("payload").alias("packed")).dropDuplicates(["digest"])
    once.write.option("compression", "uncompressed").parquet(f"{path}/payloads")

    heads = stored(rows.select("page_id", "url", "digest", F.octet_length("payload").alias("bytes"), base32_sha1(F.col("payload")).alias("sha1")), "record-heads")
    latest = heads.groupBy("digest").agg(F.max("page_id").alias("latest"), F.count("*").alias("n"))
    first = F.col("page_id").eqNullSafe(F.col("latest"))
    date = (captured or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("bytes"), F.lit("\r\n\r\n"))
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(first, "response").otherwise("revisit")),
        F.concat(F.lit("WARC-Record-ID: "), record_id(F.col("page_id"))),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]+", " ")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("sha1")),
        F.when(~first, F.concat(F.lit("WARC-Refers-To: "), record_id(F.col("latest")))),
        F.when(~first, F.lit(f"WARC-Profile: {SAME_PAYLOAD}")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(http) + F.when(first, F.col("bytes")).otherwise(0)),
    ]
    header = F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n"), http)
    join_counted(heads, latest, "digest").select("page_id", "digest", header.alias("header")).write.parquet(f"{path}/records")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record again: page_id, header and the full payload."""

    @F.pandas_udf(BinaryType())
    def unpack(packed: pd.Series) -> pd.Series:
        return packed.map(zstandard.ZstdDecompressor().decompress)

    payloads = spark.read.parquet(f"{path}/payloads")
    joined = spark.read.parquet(f"{path}/records").join(payloads, "digest", "left").select("page_id", "header", "digest", unpack("packed").alias("payload"))
    sound = F.coalesce(F.unhex(F.sha2("payload", 256)) == F.col("digest"), F.lit(False))
    checked = F.when(sound, F.col("payload")).otherwise(F.raise_error(F.concat(F.lit("damaged payload "), F.hex("digest"))).cast("binary"))
    return joined.select("page_id", "header", checked.alias("payload"))


def field(name: str) -> Column:
    """A field of the header, or null."""
    return F.nullif(F.regexp_extract("header", rf"\n{name}: ([^\r\n]*)", 1), F.lit(""))


def record_bytes() -> Column:
    """A record as it stands in a WARC file, from header and payload; a revisit holds no payload."""
    payload = F.when(field("WARC-Type") == "response", F.col("payload")).otherwise(F.lit(b""))
    return F.concat(F.col("header").cast("binary"), payload, F.lit("\r\n\r\n").cast("binary"))
