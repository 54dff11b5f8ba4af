"""Dropping lines that many documents share, such as menus, licences and notices.

Lines are exploded from their documents with their places and compared by a digest of their
normalised text. Counting combines lines before the shuffle. What a document loses goes back
to it as places, from which its text is put together again, so line texts never travel.

Lines in a ten-thousandth of all lines or more can be no more than ten thousand different
ones. These are broadcast; the others are joined by digest, and none of them is then
frequent enough to fill a task.

Defined results: a null or empty text is one empty line; every row is a document of its own,
repeated rows too; of rows with equal ids that hold a line last, all keep it; a null id is
less than any other. Columns of any name pass through.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.session import settle

SPACE = " \t\n\x0b\x0c\r"

#: A line with more than the total divided by this is joined by broadcast; there are fewer than this many.
FREQUENT = 10_000


def normalised(line: Column) -> Column:
    """A line without white space at its ends, A to Z in lower case."""
    return F.translate(F.btrim(line, F.lit(SPACE)), ascii_uppercase, ascii_lowercase)


def digest(*columns: Column) -> Column:
    """128 bits that tell texts apart in a corpus of any size."""
    return F.struct(F.xxhash64(*columns).alias("a"), F.xxhash64(F.lit(1), *columns).alias("b"))


def drop_shared_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least_chars: int = 20, least_docs: int = 3) -> DataFrame:
    """Drops lines that ``least_docs`` documents or more have in common, except in the last of those.

    Only lines of ``least_chars`` characters or more are compared. Returns ``doc`` (each row as
    it came), ``kept`` (the lines that stay, joined), ``n_lines`` and ``n_dropped``.
    """
    own_id, own_text = F.col(f"doc.`{doc_id}`"), F.coalesce(F.col(f"doc.`{text}`"), F.lit(""))
    rows = docs.select(F.struct("*").alias("doc")).select("doc", digest(own_id, own_text).alias("row"))
    lines = F.split(own_text, "\n")

    def compared(df: DataFrame) -> DataFrame:
        return df.where(F.length("line") >= least_chars).withColumn("line", digest(F.col("line")))

    once = compared(rows.select(own_id.alias("id"), F.explode(F.array_distinct(F.transform(lines, normalised))).alias("line")))
    shared = settle(once.groupBy("line").agg(F.count(F.lit(1)).alias("docs"), F.max("id").alias("last")).where(F.col("docs") >= least_docs))
    frequent = (shared.agg(F.sum("docs")).first()[0] or 0) / FREQUENT

    places = compared(rows.select("row", own_id.alias("id"), F.posexplode(F.transform(lines, normalised)).alias("place", "line")))
    hot, others = F.broadcast(shared.where(F.col("docs") > frequent)), shared.where(F.col("docs") <= frequent)
    found = places.join(hot, "line").unionByName(places.join(hot, "line", "left_anti").join(others, "line"))
    dropped = found.where(~F.col("id").eqNullSafe(F.col("last"))).groupBy("row").agg(F.collect_set("place").alias("places"))

    def without(whole: Column) -> Column:
        """The lines at all other places; ``whole`` is split once for all of them."""
        left = F.array_except(F.sequence(F.lit(0), F.size(whole) - 1), "places")
        return F.array_join(F.transform(left, lambda i: whole[i]), "\n")

    back = rows.join(dropped, "row", "left")
    return back.select(
        "doc",
        F.when(F.col("places").isNull(), own_text).otherwise(F.transform(F.array(lines), without)[0]).alias("kept"),
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("n_dropped"),
    )


def deduplicate(docs: DataFrame, **options) -> DataFrame:
    """The documents with shared lines dropped from their texts, all other columns as they were."""
    found, text = drop_shared_lines(docs, **options), options.get("text", "text")
    return found.select(*[F.col("kept" if c == text else f"doc.`{c}`").alias(c) for c in docs.columns])
