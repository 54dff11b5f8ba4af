"""Phrases whose words stand together more often than their parts would suggest.

Phrases are counted level by level: words, then pairs by their hashes alone, then all phrases that
are left. A phrase can only be frequent if all its parts are, so each level leaves out what the one
before has ruled out. What is frequent is known to the tasks by a filter of fixed size; where it or
a shared hash takes a rare phrase for a frequent one, the phrase is counted and then found rare,
so counts are exact however large the corpus.

The counts are then read as sorted streams and merged in step: in prefix order a phrase meets
the counts of its first words, in suffix order those of its last ones, and in both the
longer phrases that it is part of. Only frequent phrases take part in that.

Defined results: a null text is an empty one, a null language is ``und``; repeated rows count as
often as they stand; without frequent phrases the result is empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.llm.stored import stored

#: Texts are taken in slices of about so many characters.
SLICE_CHARS = 4_000_000

#: The filter has two to this power bits, 8 MB.
FILTER_BITS = 26

COUNTS = "lang string, phrase string, n long"

#: Ends every piece of a text. It can't be a word, as texts are split there.
BREAK = "."


def slices(batches: Iterator[pa.RecordBatch], chars: int = SLICE_CHARS) -> Iterator[pa.RecordBatch]:
    """The same rows in parts with about so many characters of text each."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.utf8_length(batch["text"]), 0).to_numpy(zero_copy_only=False))
        first = 0
        while first < len(batch):
            last = int(np.searchsorted(ends, (ends[first - 1] if first else 0) + chars)) + 1
            yield batch.slice(first, last - first)
            first = last


class Words:
    """The words of some texts in a row, as numbers, with the language of each."""

    def __init__(self, batch: pa.RecordBatch):
        texts = pc.ascii_lower(pc.fill_null(batch["text"], ""))
        pieces = pc.replace_substring_regex(texts, r"[.,;:!?\n\x0b\x0c\r]+", f" {BREAK} ")
        words = pc.split_pattern_regex(pc.binary_join_element_wise(pieces, BREAK, " "), r"[ \t]+")
        flat = words.flatten().dictionary_encode()
        self.spelling, codes = flat.dictionary, flat.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        langs = pc.fill_null(batch["lang"], "und").dictionary_encode()
        self.langs = langs.dictionary
        lang = np.repeat(langs.indices.to_numpy(zero_copy_only=False), pc.list_value_length(words).to_numpy(zero_copy_only=False))
        blank = pc.equal(self.spelling, "").to_numpy(zero_copy_only=False)[codes]
        self.codes, self.lang = codes[~blank], lang[~blank].astype(np.int64)
        self.inside = ~pc.equal(self.spelling, BREAK).to_numpy(zero_copy_only=False)[self.codes]

    def counted(self, at: np.ndarray, words: int) -> pa.RecordBatch:
        """How often each phrase of so many words stands at the places ``at``."""
        keys, size = self.lang[at], len(self.langs)
        for i in range(words):
            if size * len(self.spelling) >= 1 << 63:
                distinct, keys = np.unique(keys, return_inverse=True)
                size = len(distinct)
            keys = keys * len(self.spelling) + self.codes[at + i]
            size *= len(self.spelling)
        order = np.argsort(keys)
        first = np.flatnonzero(np.diff(keys[order], prepend=-1))
        n, place = np.diff(first, append=len(at)), at[order[first]]
        spelled = [self.spelling.take(pa.array(self.codes[place + i])) for i in range(words)]
        phrases = pc.binary_join_element_wise(*spelled, " ") if words > 1 else spelled[0]
        return pa.RecordBatch.from_arrays([self.langs.take(pa.array(self.lang[place])), phrases, pa.array(n)], ["lang", "phrase", "n"])


def hashed(texts: pa.Array) -> np.ndarray:
    return np.fromiter((xxhash.xxh64_intdigest(t) for t in texts.to_pylist()), np.uint64, len(texts))


def chained(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The hash of a phrase from that of all but its last word and the last word's own."""
    mixed = (before ^ (before >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
    return mixed + word


def filter_place(hashes: np.ndarray) -> np.ndarray:
    return ((hashes * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def passes(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether phrases may be frequent; always true for those that are."""
    place = filter_place(hashes)
    return (known[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1


def filter_of(places: DataFrame) -> np.ndarray:
    """The filter with the bits in column ``place`` set, put together by Spark from bitmaps."""
    # Spark's bitmaps number their bits from one.
    bit = F.col("place") + 1
    known = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    for part, bitmap in places.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit))).collect():
        known[(part - 1) * len(bitmap) : part * len(bitmap)] = np.frombuffer(bitmap, np.uint8)
    return known


def places_of_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array(filter_place(chained(hashed(batch["lang"]), hashed(batch["phrase"]))))], ["place"])


def places_of_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array(filter_place(batch["hash"].to_numpy().view(np.uint64)))], ["place"])


def count_phrases(texts: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """Counts of all words, and of the phrases of two to four words that occur ``least`` times or more."""
    spark = texts.sparkSession

    def counts(count, columns: str, *keys: str) -> DataFrame:
        def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in slices(batches):
                yield from count(Words(part))

        return texts.mapInArrow(counted, columns).groupBy(*keys).agg(F.sum("n").alias("n"))

    frequent = F.col("n") >= least
    single = stored(counts(lambda w: [w.counted(np.flatnonzero(w.inside), 1)], COUNTS, "lang", "phrase"), "words")
    known_words = spark.sparkContext.broadcast(filter_of(single.where(frequent).mapInArrow(places_of_words, "place long")))

    def pairs(w: Words) -> tuple[np.ndarray, np.ndarray]:
        """Where two words that may be frequent stand side by side, and the hash of each such pair."""
        of_word = hashed(w.spelling)[w.codes]
        hashes = chained(hashed(w.langs)[w.lang], of_word)
        good = w.inside & passes(known_words.value, hashes)
        at = np.flatnonzero(good[:-1] & good[1:])
        # 40 bits tell nearly all pairs apart, and keep the shuffle of their counts small.
        return at, chained(hashes[at], of_word[at + 1]) >> np.uint64(24)

    def pair_hashes(w: Words) -> Iterator[pa.RecordBatch]:
        found, n = np.unique(pairs(w)[1], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["hash", "n"])

    hashes = counts(pair_hashes, "hash long, n long", "hash").where(frequent).select("hash")
    known_pairs = spark.sparkContext.broadcast(filter_of(hashes.mapInArrow(places_of_hashes, "place long")))

    def phrases(w: Words) -> Iterator[pa.RecordBatch]:
        at, hashes = pairs(w)
        at = at[passes(known_pairs.value, hashes)]
        good = np.zeros(len(w.codes) + 2, bool)
        good[at] = True
        three = good[:-2] & good[1:-1]
        yield w.counted(at, 2)
        yield w.counted(np.flatnonzero(three), 3)
        yield w.counted(np.flatnonzero(three & good[2:]), 4)

    return single, stored(counts(phrases, COUNTS, "lang", "phrase").where(frequent), "phrases")


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, inside: float = 0.8) -> DataFrame:
    """The ``top`` phrases of each language in ``docs`` (text, lang), best first.

    A phrase of two to four words with ``a`` occurrences is scored by its weakest cut: 2,000,000
    times ``a`` over the occurrences ``l`` and ``r`` of both parts, rounded down. Phrases that
    mostly occur (``inside``) within one longer phrase are left out in its favour. ``n`` is the
    number of words in the language.
    """
    single, phrases = count_phrases(docs.select("text", F.col("lang").cast("string")), least)
    counts = single.where(F.col("n") >= least).unionByName(phrases)
    phrases = phrases.withColumn("words", F.size(F.split("phrase", " ")))

    def known(part: str, name: str) -> DataFrame:
        return counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(name)).hint("merge")

    cuts = phrases.withColumnRenamed("n", "a").select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.withColumn("first", F.expr("substring_index(phrase, ' ', k)")).join(known("first", "l"), ["lang", "first"])
    cuts = cuts.withColumn("rest", F.expr("substring_index(phrase, ' ', k - words)")).join(known("rest", "r"), ["lang", "rest"])
    score = F.expr("(2000000 * CAST(a AS DECIMAL(20, 0))) div (l + r)").alias("score")
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score, "k", "l", "r")).alias("cut"))

    parts = F.explode(F.expr("array(substring_index(phrase, ' ', words - 1), substring_index(phrase, ' ', 1 - words))"))
    around = phrases.where("words > 2").select("lang", parts.alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    share = round(100 * inside)
    own = weakest.join(around.hint("merge"), ["lang", "phrase"], "left").where(f"longer IS NULL OR 100 * longer < {share} * a")

    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = own.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top)
    totals = single.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
