"""Near-copies by SimHash, found with a hierarchical index in Gray order.

A text's fingerprint has 64 bits; each is set if most of the text's word shingles have
it set in their hash. Texts are linked when their fingerprints differ in few bits, and
groups are the connected components of these links.

Search works on distinct fingerprints only. The top of the hierarchy are nodes for two
of ``links + 2`` bit fields: fingerprints within ``links`` bits agree on at least two
fields, so every linked pair meets in some node. Below a node, its members are sorted by
Gray rank, which puts similar patterns side by side, and runs of members share upper
nodes that hold the bits they have in common. A search adds up differences on the way
down and prunes a whole run as soon as they exceed the limit. A node with too many
members is split into blocks, and every pair of its blocks is searched in a task of its
own. Each task returns a spanning forest, never all pairs.

Defined results: texts without a word have fingerprint zero and are linked with each
other; a text with fewer words than a shingle is one shingle; null ids are kept, and a
group whose ids are all null has a null id.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tradeloom.llm.components import connected_components
from tradeloom.llm.frequent import join_counted
from tradeloom.session import settle

FAN = 16
BLOCK = 4096
ALL = np.uint64(2**64 - 1)


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """SimHash of the text's lower-cased (A-Z) word shingles, as a signed 64-bit number."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingle = min(shingle, len(words))
    joined = memoryview(b" ".join(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts, ends = np.concatenate([[0], ends[:-shingle]]), ends[shingle - 1 :] - 1
    digest, bits = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for i in range(0, len(starts), 50_000):
        hashes = [digest(joined[a:b], 42) for a, b in zip(starts[i : i + 50_000].tolist(), ends[i : i + 50_000].tolist(), strict=True)]
        bits += np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * bits > len(starts)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """doc_id, the text's hash (tells documents with a null or repeated id apart) and fingerprint."""

    @F.pandas_udf(LongType())
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(x, shingle) for x in texts], dtype="int64")

    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), compute("text").alias("fingerprint"))


def gray_rank(x: np.ndarray) -> np.ndarray:
    """The place of each pattern in the Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        x = x ^ (x >> np.uint64(shift))
    return x


class GrayIndex:
    """A forest over members sorted by group and Gray rank.

    Each level has the nodes' shared ``mask`` of bits, the ``pattern`` on it and the
    ``start`` of their children one level below.
    """

    def __init__(self, group: np.ndarray, members: np.ndarray):
        self.levels = [(members, np.full(len(members), ALL), None)]
        while True:
            pattern, mask, _ = self.levels[-1]
            first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
            place = np.arange(len(group)) - np.repeat(first, np.diff(np.r_[first, len(group)]))
            start = np.flatnonzero(place % FAN == 0)
            every, some = np.bitwise_and.reduceat(pattern, start), np.bitwise_or.reduceat(pattern, start)
            shared = np.bitwise_and.reduceat(mask, start) & ~(every ^ some)
            self.levels.append((every & shared, shared, np.r_[start, len(group)]))
            group = group[start]
            if len(first) == len(start):
                break

    def linked(self, queries: np.ndarray, roots: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (place in queries, member) within ``limit`` bits, below each query's root."""
        ask, node = np.arange(len(queries)), roots
        pattern, mask, start = self.levels[-1]
        apart = np.bitwise_count((queries ^ pattern[node]) & mask[node]).astype(int)
        for lower in self.levels[-2::-1]:
            keep = apart <= limit
            ask, node, apart = ask[keep], node[keep], apart[keep]
            count = start[node + 1] - start[node]
            child = np.repeat(start[node] - np.r_[0, np.cumsum(count)[:-1]], count) + np.arange(count.sum()) if len(node) else node
            known = np.repeat(mask[node], count)
            ask, apart = np.repeat(ask, count), np.repeat(apart, count)
            pattern, mask, start = lower
            apart = apart + np.bitwise_count((queries[ask] ^ pattern[child]) & mask[child] & ~known)
            node = child
        keep = apart <= limit
        return ask[keep], node[keep]


def join_up(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Joins the trees of linked members; every root is the smallest place in its tree."""
    while len(a):
        a, b = root[a], root[b]
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (up := root[root]).tolist() != root.tolist():
            root = up
    return root


def link_groups(batch: pd.DataFrame, limit: int) -> pd.DataFrame:
    """A spanning forest of the links inside each group (columns node and fingerprint)."""
    members = batch["fingerprint"].to_numpy().view(np.uint64)
    group = pd.factorize(pd.MultiIndex.from_frame(batch[["field", "value", "i", "j"]]))[0]
    order = np.lexsort((gray_rank(members), group))
    members, group = members[order], group[order]
    index, root = GrayIndex(group, members), np.arange(len(members))
    for i in range(0, len(members), 1024):
        ask, found = index.linked(members[i : i + 1024], group[i : i + 1024], limit)
        root = join_up(root, ask + i, found)
    tied = root != np.arange(len(root))
    return pd.DataFrame({"a": members[tied].view(np.int64), "b": members[root[tied]].view(np.int64)})


def linked_fingerprints(distinct: DataFrame, limit: int) -> DataFrame:
    """Links a, b that connect all distinct fingerprints within ``limit`` bits of each other."""
    edges = [round(64 * i / (limit + 2)) for i in range(limit + 3)]
    fields = [((1 << (high - low)) - 1) << low for low, high in zip(edges, edges[1:], strict=False)]
    signed = [(a | b) - (2**64 if (a | b) >> 63 else 0) for a, b in combinations(fields, 2)]
    nodes = F.array(*[F.struct(F.lit(n).alias("field"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("value")) for n, m in enumerate(signed)])
    members = distinct.select("fingerprint", F.explode(nodes).alias("node")).select("fingerprint", "node.*")
    sizes = members.groupBy("field", "value").agg(F.count("*").alias("members")).where("members > 1")
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    home = F.pmod(F.xxhash64("fingerprint"), blocks).cast("int")
    others = F.filter(F.sequence(F.lit(0), blocks - 1), lambda x: (x != home) | (blocks == 1))
    dealt = members.join(sizes, ["field", "value"]).select("fingerprint", "field", "value", home.alias("home"), F.explode(others).alias("other"))
    dealt = dealt.select("fingerprint", "field", "value", F.least("home", "other").alias("i"), F.greatest("home", "other").alias("j"))
    key = ["field", "value", "i", "j"]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            last = (batch[key] == batch[key].iloc[-1]).all(axis=1)
            rest, whole = batch[last], batch[~last]
            if len(whole):
                yield link_groups(whole, limit)
        if rest is not None:
            yield link_groups(rest, limit)

    return dealt.repartition(*key).sortWithinPartitions(*key).mapInPandas(search, "a long, b long")


def near_copies(docs: DataFrame, shingle: int = 4, limit: int = 4) -> DataFrame:
    """doc_id, text_hash, fingerprint and group (any fingerprint of the group) of every document."""
    rows = settle(fingerprints(docs, shingle))
    distinct = settle(rows.groupBy("fingerprint").agg(F.count("*").alias("n")))
    groups = connected_components(linked_fingerprints(distinct.select("fingerprint"), limit))
    grouped = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    found = join_counted(rows, grouped.select("fingerprint", F.coalesce("group", "fingerprint").alias("group"), "n"), "fingerprint")
    return found.select("doc_id", "text_hash", "fingerprint", "group")


def with_component_ids(found: DataFrame) -> DataFrame:
    """Adds the smallest doc_id of each group as component_id."""
    return join_counted(found, found.groupBy("group").agg(F.min("doc_id").alias("component_id"), F.count("*").alias("n")), "group")


def keep_one_copy(docs: DataFrame, shingle: int = 4, limit: int = 4) -> DataFrame:
    """One document of each group, that with the smallest id, with all its columns."""
    found = near_copies(docs, shingle, limit)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("first")
    kept = found.groupBy("group").agg(first).select(F.col("first.doc_id").alias("kept_id"), F.col("first.text_hash").alias("kept_hash"))
    rows = docs.select(F.struct("*").alias("doc"), docs["doc_id"].alias("row_id"), F.xxhash64(docs["text"]).alias("row_hash"))
    rows = rows.join(kept, F.col("row_id").eqNullSafe(F.col("kept_id")) & (F.col("row_hash") == F.col("kept_hash")))
    place = F.row_number().over(Window.partitionBy("row_id", "row_hash").orderBy("row_hash"))
    return rows.withColumn("place", place).where("place = 1").select("doc.*")
