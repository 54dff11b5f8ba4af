"""Language identification by compression.

One dictionary of sample text per language primes a zstandard compressor. A text
is compressed piece by piece with each dictionary; the language whose dictionary gives
the smallest sum over all pieces wins, and the relative gap to the second smallest is
the margin. Every piece starts from the dictionary alone, so the margin of a text does
not shrink as it gets longer.

Defined results: a null text, or one without a letter, is ``und`` with margin 0;
ties go to the language with more training documents; with a single learned
language every text with letters gets it with margin 1, and without any every text is
``und``. Classification is one pass over the documents without a shuffle and reads every
text whole.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

UNDETERMINED = "und"
#: Bytes compressed at a time: few, so that the dictionary counts for more than the piece's own history.
PIECE = 4096
NOT_LETTERS = re.compile(r"[\W\d_]+")
RESULT = StructType([StructField("lang", StringType()), StructField("margin", DoubleType())])


def letters(text: str | None) -> bytes:
    """Lower-case words of letters, one space between them; nothing if there are only fractions, powers and the like."""
    words = NOT_LETTERS.sub(" ", (text or "").lower()).strip()
    return words.encode("utf-8", "replace") if any(map(str.isalpha, words)) else b""


@dataclass
class CompressionClassifier:
    """Languages, most frequent first, with their dictionary text."""

    dictionaries: dict[str, bytes]
    compressors: list = field(default_factory=list, repr=False)

    def __getstate__(self) -> dict:
        return {"dictionaries": self.dictionaries, "compressors": []}

    def classify(self, text: str | None) -> tuple[str, float]:
        body = letters(text)
        if not body or not self.dictionaries:
            return UNDETERMINED, 0.0
        if not self.compressors:
            params = zstandard.ZstdCompressionParameters.from_level(6, min_match=4, write_content_size=0, write_checksum=0, write_dict_id=0)
            for raw in self.dictionaries.values():
                primed = zstandard.ZstdCompressionDict(raw, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                self.compressors.append(zstandard.ZstdCompressor(compression_params=params, dict_data=primed))
        pieces = [body[i : i + PIECE] for i in range(0, len(body), PIECE)]
        sizes = np.array([sum(len(c.compress(x)) for x in pieces) for c in self.compressors])
        best = int(sizes.argmin())
        others = np.delete(sizes, best)
        margin = 1 - sizes[best] / others.min() if len(others) else 1.0
        return list(self.dictionaries)[best], float(margin)


def learn_languages(docs: DataFrame, dictionary_bytes: int = 60_000, docs_per_language: int = 200) -> CompressionClassifier:
    """Dictionaries from labelled rows (text, lang).

    Per language at most ``docs_per_language`` different texts, chosen by their hash,
    give at most ``dictionary_bytes`` bytes; nothing else reaches the driver. Copies
    count once, so a large group of them cannot fill a dictionary.
    """
    rows = docs.where("lang is not null and text is not null").select("lang", "text", F.xxhash64("text").alias("hash"))
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    order = Window.partitionBy("lang").orderBy("hash")
    first = rows.select("lang", "hash").distinct().withColumn("place", F.row_number().over(order)).where(F.col("place") <= docs_per_language)
    part = F.min(F.substring("text", 1, dictionary_bytes)).alias("text")
    chosen = rows.join(F.broadcast(first), ["lang", "hash"]).groupBy("lang", "place").agg(part).toPandas()
    texts = {lang: b" ".join(letters(t) for t in g.sort_values("place")["text"])[:dictionary_bytes] for lang, g in chosen.groupby("lang")}
    by_count = sorted(texts, key=lambda x: (-counts[x], x))
    return CompressionClassifier({x: texts[x] for x in by_count if len(texts[x]) >= 8})


def language(text: Column, model: CompressionClassifier) -> Column:
    """A struct of ``lang`` and ``margin``."""

    @F.pandas_udf(RESULT)
    def classify(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.classify(x) for x in texts], columns=["lang", "margin"])

    return classify(text)


@F.pandas_udf(BooleanType())
def has_letters(text: pd.Series) -> pd.Series:
    return text.map(lambda x: bool(letters(x))).astype(bool)


def keep_identified(docs: DataFrame, min_margin: float = 0.001) -> DataFrame:
    """The documents whose language is clear, with all their columns.

    Undetermined texts and those whose two best languages lie within
    ``min_margin`` of each other go. The model learns from the documents' own lang;
    where that teaches no language, every text with letters stays.
    """
    model = learn_languages(docs)
    if not model.dictionaries:
        return docs.where(has_letters("text"))
    found = docs.select(F.struct("*").alias("doc"), language(docs["text"], model).alias("found"))
    return found.where((F.col("found.lang") != UNDETERMINED) & (F.col("found.margin") >= min_margin)).select("doc.*")
