"""Approximate nearest neighbours by multi-index hashing.

Learned rotations turn vectors into binary codes, so near vectors differ in few bits.
Codes are split into short words and every word's position is indexed. The flips allowed
in the words are chosen so that a code within the reach can't differ by more in all of them
(pigeonhole), so probing the words that close finds every code within the reach, and most
codes somewhat beyond. Of the codes found, those within the radius are reranked by exact
distance on the original vectors. Reach and radius are learned from a sample so that nearly
all true neighbours pass both.

The index is dealt to blocks by a hash of the id, so no block depends on the data's
clusters; every query visits every block and brings its best rows back. The number of
blocks follows the number of rows. A query that finds fewer than k codes in a block is
compared with all rows of that block.

Defined results: null vectors, vectors without a non-zero component or with a null or
non-finite one, and vectors whose length is not the usual one take no part; rows that
share an id count once (the smallest vector); a query never finds its own id; equal
distances are ordered by id; with fewer than k candidates all are returned.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Words of 16 bits in a code.
WORDS = 16

#: All words by the number of their bits, and how many have up to so many.
FLIPS = np.arange(1 << 16, dtype=np.uint16)
FLIPS = FLIPS[np.argsort(np.bitwise_count(FLIPS), kind="stable")]
WITHIN = np.cumsum(np.bincount(np.bitwise_count(FLIPS)))

#: Rows that make a block worth while, most rows in a block, and most queries sent to one together.
LEAST_ROWS, MOST_ROWS, MOST_QUERIES = 2_000, 200_000, 100_000


def flips_allowed(reach: int) -> np.ndarray:
    """Flips for each word (-1: not even none) such that a code within ``reach`` bits keeps to them somewhere."""
    return (reach + 1 + np.arange(WORDS)) // WORDS - 1


@dataclass
class RotatedCodes:
    """Codes of 256 bits: the signs of centred, rotated vectors."""

    centre: np.ndarray
    rotation: np.ndarray
    reach: int = 16 * WORDS
    radius: int = 16 * WORDS

    @classmethod
    def fit(cls, x: np.ndarray, k: int, recall: float, rounds: int = 30, seed: int = 5) -> RotatedCodes:
        """Rotations that bring vectors close to their own signs, with reach and radius for the wanted recall."""
        rng = np.random.default_rng(seed)
        centre, dims, parts = x.mean(0), x.shape[1], []
        y = x - centre
        while dims * len(parts) < 16 * WORDS:
            r = np.linalg.qr(rng.normal(size=(dims, dims)))[0]
            for _ in range(rounds):
                u, _, vt = np.linalg.svd(np.where(y @ r > 0, 1.0, -1.0).T @ y)
                r = (u @ vt).T
            parts.append(r)
        codes = cls(centre, np.hstack(parts)[:, : 16 * WORDS])
        if len(x) > 1:
            bits = codes.encode(x)
            near = [np.argsort(((x - v) ** 2).sum(1), kind="stable")[1 : k + 1] for v in x[:500]]
            apart = np.concatenate([np.bitwise_count(bits[n] ^ code) for n, code in zip(near, bits, strict=False)])
            codes.radius = int(np.quantile(apart.sum(1, dtype=int), recall, method="higher"))
            codes.reach = next(r for r in range(16 * WORDS + 1) if (apart <= flips_allowed(r)).any(1).mean() >= recall)
        return codes

    def encode(self, x: np.ndarray) -> np.ndarray:
        return np.packbits((x - self.centre) @ self.rotation > 0, axis=1).view(np.uint16)


class WordIndex:
    """For every position in the codes, the rows ordered by the word they have there."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.order = [np.argsort(words, kind="stable") for words in codes.T]
        self.counts = [np.bincount(words, minlength=1 << 16) for words in codes.T]
        self.starts = [np.cumsum(counts) - counts for counts in self.counts]

    def probe(self, code: np.ndarray, reach: int) -> np.ndarray:
        """Rows with a word as close as ``reach`` allows; all whose code differs in up to so many bits are among them."""
        hit = np.zeros(len(self.codes), bool)
        for j, flips in enumerate(flips_allowed(reach)):
            if flips >= 0:
                words = code[j] ^ FLIPS[: WITHIN[min(flips, 16)]]
                counts = self.counts[j][words]
                words, counts = words[counts > 0], counts[counts > 0]
                places = np.repeat(self.starts[j][words] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
                hit[self.order[j][places]] = True
        return np.flatnonzero(hit)

    def within(self, code: np.ndarray, reach: int, radius: int) -> np.ndarray:
        """Of the rows probed, those whose code differs in at most ``radius`` bits."""
        rows = self.probe(code, reach)
        return rows[np.bitwise_count(self.codes[rows] ^ code).sum(1, dtype=int) <= radius]


def usable(vector: str) -> Column:
    return F.expr(f"{vector} is not null and exists({vector}, x -> x <> 0) and forall({vector}, x -> coalesce(abs(x) < double('infinity'), false))")


def nearest(vectors: DataFrame, queries: Column, k: int = 10, recall: float = 0.97, sample: int = 5_000) -> DataFrame:
    """query_id, rank, vec_id and score (Euclidean distance) of each query's k nearest rows.

    ``vectors`` has vec_id and embedding; ``queries`` says which rows are queries. The
    codes are learned from at most ``sample`` vectors, chosen by a hash of their id; all
    rows are indexed.
    """
    spark = vectors.sparkSession
    rows = vectors.where("vec_id is not null").where(usable("embedding")).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    chosen = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).toPandas()["embedding"]
    if chosen.empty:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    dims = int(chosen.map(len).mode()[0])
    codes = RotatedCodes.fit(np.stack([v for v in chosen if len(v) == dims]).astype(float), k, recall)

    total, asking = vectors.agg(F.count(F.lit(1)), F.count_if(queries)).first()
    blocks = max(-(-total // MOST_ROWS), min(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // LEAST_ROWS)))
    parts = max(1, -(-asking // MOST_QUERIES))

    def each(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def dealt(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    rows = rows.where(F.size("embedding") == dims)
    indexed = rows.select("vec_id", "embedding", dealt(blocks).alias("block"), each(parts).alias("part"))
    asked = rows.where(queries).select("vec_id", "embedding", each(blocks).alias("block"), dealt(parts).alias("part"))

    def search(block: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(block) and len(queries):
            ids, x = block["vec_id"].to_numpy(), np.stack(block["embedding"]).astype(float)
            index = WordIndex(codes.encode(x))
            q = np.stack(queries["embedding"]).astype(float)
            for query, v, code in zip(queries["vec_id"], q, codes.encode(q), strict=True):
                found = index.within(code, codes.reach, codes.radius)
                if len(found) <= k:
                    found = np.arange(len(ids))
                found = found[ids[found] != query]
                score = np.sqrt(((x[found] - v) ** 2).sum(1))
                best = np.lexsort((ids[found], score))[:k]
                out.append(pd.DataFrame({"query_id": query, "vec_id": ids[found][best], "score": score[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    keys = ["block", "part"]
    found = indexed.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
