"""Scoring texts with a trigram model kept in Elias-Fano tries.

Counts come from every training text. Blocks of documents send their distinct words, pairs
and triples to shards; a shard sums the counts, builds a trie of each order and answers with
what it holds on the entries asked for. Entries are dealt by all their words, so the followers
of a frequent word or pair are spread over all shards, and an entry travels once per block
however often it stands there. The number of shards follows the size of the texts, so the
model grows with the corpus while each shard stays about as large.

A trie has three memory-mapped levels: the sorted codes of contexts, monotone pointers from a
context to its followers, and the followers, whose codes are relative to their context so that
the whole level is monotone. Monotone levels are stored by Elias-Fano: low bits packed, high
bits in unary. Shares of pairs and triples are quantised to 16 bits on a log scale. Entries
asked for are searched in order among the followers of their own context, some blocks at a time.

A word's probability after two others is their triple's count, backed by the probability after
one word as if that had been seen ``prior`` times, which is backed in the same way by the word's
smoothed share of all words.

Defined results: a null or empty text is scored as its end token alone; texts with a null
id are scored but not learned from; without training texts every probability is 1 of 1.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.llm.blocks import blocks, pack, unpack
from tradeloom.llm.phrases import chained, hashed

#: The hash that stands for what comes before a text.
START = np.uint64(0x5851F42D4C957F2D)

#: Bits of a code that tell the contexts apart, and as many for the followers: of words, pairs and triples.
HALVES = (31, 27, 27)

STEP, UNSEEN = 4096, 65535

#: Bytes of text for each shard of the model, and entries that a shard looks up at once.
SHARD_BYTES, AT_ONCE = 32_000_000, 1_000_000


def mapped(values: np.ndarray) -> np.ndarray:
    """The same values in a memory-mapped file that vanishes with the array."""
    if not values.size:
        return values
    with tempfile.TemporaryFile() as f:
        values.tofile(f)
        f.flush()
        return np.memmap(f, values.dtype, "r", shape=values.shape)


class EliasFano:
    """A sorted sequence of whole numbers, readable from any place; low bits fill whole bytes."""

    EVERY = 4096

    def __init__(self, values: np.ndarray):
        self.size = len(values)
        top = int(values[-1]) + 1 if self.size else 1
        self.low_bytes = -(-max(0, (top // max(self.size, 1)).bit_length() - 1) // 8)
        ones = (values >> 8 * self.low_bytes) + np.arange(self.size)
        unary = np.zeros(int(ones[-1]) + 1 if self.size else 0, bool)
        unary[ones] = True
        self.high = mapped(np.packbits(unary))
        self.at = np.r_[ones[:: self.EVERY], len(unary)]
        self.low = mapped(np.ascontiguousarray(values, "<i8").view(np.uint8).reshape(-1, 8)[:, : self.low_bytes])

    def read(self, start: int, end: int) -> np.ndarray:
        """The numbers at places start to end."""
        if end <= start:
            return np.zeros(0, np.int64)
        first = start // self.EVERY
        bit, last = int(self.at[first]), int(self.at[min(-(-end // self.EVERY), len(self.at) - 1)])
        ones = np.flatnonzero(np.unpackbits(self.high[bit // 8 : -(-last // 8)])[bit % 8 :])
        skipped = start - first * self.EVERY
        high = ones[skipped : skipped + end - start] + bit - np.arange(start, end)
        low = np.zeros((end - start, 8), np.uint8)
        low[:, : self.low_bytes] = self.low[start:end]
        return (high << 8 * self.low_bytes) | low.view("<i8").reshape(-1)


class Trie:
    """Followers below their contexts, each with a value."""

    def __init__(self, codes: np.ndarray, values: np.ndarray, half: int):
        """Codes are sorted, each once; their last ``half`` bits are the follower's."""
        self.half = half
        contexts, pointers = np.unique(codes >> half, return_index=True)
        pointers = np.r_[pointers, len(codes)]
        owner = np.repeat(np.arange(len(contexts)), np.diff(pointers))
        self.contexts, self.pointers = EliasFano(contexts), EliasFano(pointers)
        self.followers = EliasFano(owner << half | codes & ((1 << half) - 1))
        self.values = mapped(values)

    def look_up(self, codes: np.ndarray, missing: int, run: int = 1_000_000) -> np.ndarray:
        """The values of ``codes``, in any order; ``missing`` where there is none."""
        out = np.full(len(codes), missing, self.values.dtype)
        contexts, pointers = (x.read(0, x.size) for x in (self.contexts, self.pointers))
        order = np.argsort(codes)
        asked = codes[order]
        context = np.searchsorted(contexts, asked >> self.half)
        known = context < len(contexts)
        known[known] = contexts[context[known]] == asked[known] >> self.half
        order, asked, context = order[known], asked[known], context[known]
        wanted = context << self.half | asked & ((1 << self.half) - 1)
        first = 0
        while first < len(contexts):
            end = max(first + 1, int(np.searchsorted(pointers, pointers[first] + run, "right")) - 1)
            here = self.followers.read(pointers[first], pointers[end])
            among = slice(*np.searchsorted(context, [first, end]))
            at = np.searchsorted(here, wanted[among])
            hit = at < len(here)
            hit[hit] = here[at[hit]] == wanted[among][hit]
            out[order[among][hit]] = self.values[pointers[first] + at[hit]]
            first = end
        return out


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the distinct tokens, each token's place among them, and the number of tokens of each text.

    Tokens are words in lower case (A-Z), then one empty word that ends the text.
    """
    ended = pc.binary_join_element_wise(pc.ascii_lower(pc.fill_null(texts, "")), "", " ")
    lists = pc.split_pattern_regex(ended, r"[ \t\n\x0b\x0c\r]+")
    flat, offsets = lists.flatten().dictionary_encode(), lists.offsets.to_numpy()
    places = flat.indices.to_numpy()
    token = pc.not_equal(flat.dictionary, "").to_numpy(zero_copy_only=False)[places]
    token[offsets[1:] - 1] = True
    return hashed(flat.dictionary), places[token], np.add.reduceat(token, offsets[:-1], dtype=np.int64)


def entry_codes(hashes: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    """Codes of the word, pair and triple that end at each token; texts begin at ``starts``."""

    def before(x: np.ndarray) -> np.ndarray:
        moved = np.r_[START, x[:-1]]
        moved[starts] = START
        return moved

    last = before(hashes)
    codes = [hashes >> np.uint64(2)]
    for context in (last, chained(before(last), last)):
        codes.append(context >> np.uint64(37) << np.uint64(27) | chained(context, hashes) >> np.uint64(37))
    return [x.view(np.int64) for x in codes]


def deal(codes: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct codes by shard, sorted in each, where shards start, and the place of every code."""
    found, of = np.unique(codes, return_inverse=True)
    shard = ((found.view(np.uint64) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(33)) % np.uint64(shards)).astype(np.min_scalar_type(shards))
    order = np.argsort(shard, kind="stable")
    moved = np.empty(len(order), np.int64)
    moved[order] = np.arange(len(order))
    return found[order], np.searchsorted(shard[order], np.arange(shards + 1)), moved[of]


def learn_entries(codes: list[bytes], counts: list[bytes], order: int) -> tuple[Trie, int]:
    """A trie of a shard's entries from all blocks, and how often they occur together."""
    seen = [np.zeros((2, 0), np.int64)]
    for code, count in zip(codes, counts, strict=True):
        pair = np.stack([np.cumsum(unpack(code)), unpack(count)])
        seen.append(pair[:, pair[1] > 0])
    code, count = np.concatenate(seen, axis=1)
    by_code = np.argsort(code)
    code, count = code[by_code], count[by_code]
    first = np.flatnonzero(np.diff(code, prepend=-1))
    code, count = code[first], np.add.reduceat(count, first) if len(first) else count
    total = int(count.sum())
    # Words keep their exact counts.
    values = np.minimum(np.round(-np.log10(count / max(total, 1)) * STEP), UNSEEN - 1).astype(np.uint16) if order else count
    return Trie(code, values, HALVES[order]), total


def answer(parcels: pd.DataFrame) -> pd.DataFrame:
    """What a shard has learned from all blocks about the entries of each."""
    found, totals, sizes = [], [], []
    for order in range(3):
        codes = [x[order] for x in parcels["codes"]]
        trie, total = learn_entries(codes, [x[order] for x in parcels["counts"]], order)
        totals.append(total)
        sizes.append(trie.followers.size)
        answers, held, size = [], [], 0
        for i, packed in enumerate(codes):
            held.append(np.cumsum(unpack(packed)))
            size += len(held[-1])
            if size >= AT_ONCE or i == len(codes) - 1:
                values = trie.look_up(np.concatenate(held), UNSEEN if order else 0)
                answers += [pack(x) for x in np.split(values, np.cumsum([len(x) for x in held])[:-1])]
                held, size = [], 0
        found.append(answers)
    return pd.DataFrame({"block": parcels["block"], "shard": parcels["shard"], "found": list(zip(*found, strict=True)), "totals": [totals] * len(parcels), "distinct": sizes[0]})


def score_texts(docs: DataFrame, learn: Column, prior: float = 4.0) -> DataFrame:
    """Scores every document (doc_id, text) with a model of those where ``learn`` is true.

    Returns doc_id, n_tokens, n_known (tokens seen in training), train_tokens, base_score
    (log10 probability by smoothed word counts) and score (by the trigram model).
    """
    spark, key = docs.sparkSession, docs.schema["doc_id"].dataType
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // SHARD_BYTES)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, rows in blocks(batches):
            hashes, places, lengths = tokens(rows["text"])
            learned = np.repeat(rows["learn"].to_numpy(zero_copy_only=False), lengths)
            sent = []
            for codes in entry_codes(hashes[places], np.cumsum(lengths) - lengths):
                codes, cuts, of = deal(codes, shards)
                counts = np.bincount(of[learned], minlength=len(codes))
                spans = [slice(a, b) for a, b in zip(cuts, cuts[1:], strict=False)]
                sent.append(([pack(np.diff(codes[s], prepend=0)) for s in spans], [pack(counts[s]) for s in spans]))
            codes, counts = (pa.array(zip(*x, strict=True), pa.list_(pa.binary())) for x in zip(*sent, strict=True))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(shards)), pa.array(np.full(shards, block)), codes, counts], ["shard", "block", "codes", "counts"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, rows in blocks(batches):
            packed = [[pack(x.view(np.int64) if x.dtype == np.uint64 else x)] for x in tokens(rows["text"])]
            ids = pa.array([rows["doc_id"].to_pylist()], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([pa.array([block]), ids, *map(pa.array, packed)], ["block", "doc_ids", "hashes", "places", "lengths"])

    def score(placed: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        block, answers = placed.iloc[0], answers.sort_values("shard")
        hashes, places, lengths = (unpack(block[x]) for x in ("hashes", "places", "lengths"))
        starts = np.cumsum(lengths) - lengths
        totals, seen = np.stack(answers["totals"]), []
        for order, codes in enumerate(entry_codes(hashes.view(np.uint64)[places], starts)):
            codes, cuts, of = deal(codes, shards)
            found = [unpack(x[order]) for x in answers["found"]]
            if [len(x) for x in found] != np.diff(cuts).tolist():
                raise RuntimeError("the documents have changed while they were scored")
            if order:
                found = [np.where(x == UNSEEN, 0.0, 10.0 ** (-x / STEP) * n) for x, n in zip(found, totals[:, order], strict=True)]
            seen.append(np.concatenate(found)[of])
        trained, distinct = int(totals[:, 0].sum()), int(answers["distinct"].sum())
        alone = chance = (seen[0] + 0.5) / (trained + 0.5 * (distinct + 1))
        texts = seen[0][lengths[0] - 1]
        for context, both in zip(seen, seen[1:], strict=False):
            context = np.r_[texts, context[:-1]]
            context[starts] = texts
            chance = (both + prior * chance) / (context + prior)
        return pd.DataFrame({
            "doc_id": block["doc_ids"],
            "n_tokens": lengths,
            "n_known": np.add.reduceat(seen[0] > 0, starts, dtype=np.int64),
            "train_tokens": trained,
            "base_score": np.add.reduceat(np.log10(alone), starts),
            "score": np.add.reduceat(np.log10(chance), starts),
        })

    texts = docs.select(F.col("doc_id").cast("string"), "text", F.coalesce(learn, F.lit(False)).alias("learn"))
    parcels = texts.mapInArrow(ask, "shard long, block long, codes array<binary>, counts array<binary>")
    answers = parcels.groupBy("shard").applyInPandas(answer, "block long, shard long, found array<binary>, totals array<long>, distinct long")
    placed = texts.mapInArrow(place, "block long, doc_ids array<string>, hashes binary, places binary, lengths binary")
    columns = "doc_id string, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    found = placed.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(score, columns)
    return found.withColumn("doc_id", F.col("doc_id").cast(key))
