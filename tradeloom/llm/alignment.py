"""Which tokens of two tokenizers cover the same bytes of a text, and which pairs do so most often.

A text is cut into groups where tokens of both tokenizers end at the same byte; in a group every
token of one is linked with every token of the other. Neither tokenizer merges across a single
space before a word, so each distinct word of a slice of documents is aligned once and documents
are put together from their words. Texts with longer runs of white space are aligned whole.

Alignment works on Arrow columns: token lists are flattened with their parents, token lengths are
summed to byte ends, ends and groups are matched by hash joins, and links are counted by grouping.
Spark merges the counts of documents by pair. Pairs with a share of all counts that only so many
can have are sent to every task; the others meet their counts in a join.

Defined results: null and empty texts, and texts that a tokenizer changes, have no tokens and no
links; strings that name special tokens are plain text; repeated rows count as documents each.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.llm.phrases import slices
from tradeloom.llm.stored import stored

#: How the byte-level tokenizer splits texts before it merges.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

SPACE_PIECE = "▁"

#: White space around a space, or a space at either end: there a token may cover more than one space.
RUN_OF_SPACE = r"^ |[\s\pZ\x0b\x{85}] [\s\pZ\x0b\x{85}]|  | $"

#: A pair with more than the sum of all counts divided by this is sent to every task; there are fewer than this many.
FREQUENT = 300_000

ALIGNED = "row long, doc_id string, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<int>"


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if printable, else the next free one from 256."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Encoders:
    """Both tokenizers with the bytes of every token, made from the contents of their files."""

    def __init__(self, byte_level: str, pieces: bytes):
        definition, letters = json.loads(byte_level), byte_letters()
        special = {t["content"] for t in definition["added_tokens"]}
        ranks = {bytes(letters[x] for x in token): i for token, i in definition["model"]["vocab"].items() if token not in special}
        self.a = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        spelled = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(SPACE_PIECE, " ").encode() for i, p in enumerate(spelled)]
        a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            a_bytes[i] = token
        self.bytes = pa.array(a_bytes, pa.binary()), pa.array(b_bytes, pa.binary())
        self.by_word = not any(SPACE_PIECE in p.lstrip(SPACE_PIECE) for p in spelled)

    def encode(self, texts: pa.Array) -> tuple[pa.ListArray, pa.ListArray]:
        """Token ids of each text with a space before it."""
        whole = texts.to_pylist()
        lists = [self.a.encode_ordinary(" " + t) for t in whole], self.b.encode(whole, num_threads=1) if whole else []
        return tuple(pa.array(x, pa.list_(pa.int32())) for x in lists)

    def units(self, texts: pa.Array) -> pa.ListArray:
        """The parts of each text that are encoded alone: words after single spaces, or the whole text."""
        split = pc.split_pattern(texts, " ")
        odd = pc.or_(pc.match_substring_regex(texts, RUN_OF_SPACE), pa.scalar(not self.by_word))
        if not pc.any(odd).as_py():
            return split
        return pa.array([[t] if o else s for t, o, s in zip(texts.to_pylist(), odd.to_pylist(), split.to_pylist(), strict=True)], pa.list_(pa.string()))


def numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy() if isinstance(column, pa.ChunkedArray) else column.to_numpy(zero_copy_only=False)


def joined(left: dict, right: dict, key: str) -> pa.Table:
    return pa.table(left).join(pa.table(right), key, join_type="inner", use_threads=False)


def counted(table: pa.Table, keys: list[str], value: str) -> pa.Table:
    return table.group_by(keys, use_threads=False).aggregate([(value, "sum")]).rename_columns([*keys, value])


class AlignedUnits:
    """Groups and links of distinct texts. Those that a tokenizer changes are not ``whole`` and have none."""

    def __init__(self, texts: pa.Array, encoders: Encoders):
        size = len(texts)
        lists, given = encoders.encode(texts), pc.binary_join_element_wise("", texts, " ").cast(pa.binary())
        whole = np.ones(size, bool)
        for ids, table in zip(lists, encoders.bytes, strict=True):
            spelled = pc.binary_join(pa.ListArray.from_arrays(ids.offsets, table.take(ids.flatten())), b"")
            whole &= numpy(pc.equal(spelled, given))
        self.whole = whole
        # The bytes of both sides are equal, so ends can be counted through all texts at once.
        tokens, of, ends = [], [], []
        for ids, table in zip(lists, encoders.bytes, strict=True):
            parents, flat = numpy(pc.list_parent_indices(ids)), ids.flatten()
            kept = pa.array(whole[parents])
            tokens.append(numpy(flat.filter(kept)))
            of.append(parents[whole[parents]])
            ends.append(pc.cumulative_sum(pc.binary_length(table.take(flat.filter(kept))).cast(pa.int64())))
        common = np.sort(numpy(joined({"end": ends[0]}, {"end": ends[1]}, "end")["end"]))
        groups = [np.searchsorted(common, numpy(e)) for e in ends]
        of_group = np.zeros(len(common), np.int64)
        of_group[groups[0]] = of[0]
        sizes = [np.bincount(g, minlength=len(common)) for g in groups]
        self.n_a, self.n_b = (np.bincount(x, minlength=size) for x in of)
        self.n_groups = np.bincount(of_group, minlength=size)
        self.n_links = np.bincount(of_group, sizes[0] * sizes[1], size).astype(np.int64)
        self.described = described(tokens, groups, sizes, of_group, size, [len(t) for t in encoders.bytes])

        sides = [counted(pa.table({"group": g, name: t, f"n_{name}": np.ones(len(t), np.int64)}), ["group", name], f"n_{name}") for name, g, t in zip("ab", groups, tokens, strict=True)]
        links = sides[0].join(sides[1], "group", join_type="inner", use_threads=False)
        pair = numpy(links["a"]).astype(np.int64) * len(encoders.bytes[1]) + numpy(links["b"])
        links = counted(pa.table({"unit": of_group[numpy(links["group"])], "pair": pair, "times": numpy(links["n_a"]) * numpy(links["n_b"])}), ["unit", "pair"], "times").sort_by("unit")
        self.pair, self.times = numpy(links["pair"]), numpy(links["times"])
        self.starts = np.searchsorted(numpy(links["unit"]), np.arange(size + 1))


def described(tokens: list, groups: list, sizes: list, of_group: np.ndarray, size: int, ids: list[int]) -> pa.Array:
    """``a1,a2|b1;a3|b2`` for each text: ids of both sides by group, taken from tables of ready-made parts."""
    before = np.cumsum(sizes[0] + sizes[1]) - sizes[0] - sizes[1]
    total = len(tokens[0]) + len(tokens[1])
    part, at, base = np.empty(total, np.int64), np.arange(len(of_group)), 0
    spelled = []
    for side, (token, group, n) in enumerate(zip(tokens, groups, ids, strict=True)):
        first = np.r_[True, group[1:] != group[:-1]] if len(group) else np.zeros(0, bool)
        place = np.arange(len(group)) - (np.cumsum(sizes[side]) - sizes[side])[group]
        opens = first & (np.r_[True, of_group[1:] != of_group[:-1]][group] if side == 0 else False)
        kind = np.where(opens, 2, np.where(first, 1, 0))
        part[before[group] + place + (sizes[0][group] if side else 0)] = base + kind * n + token
        numbers = pa.array(np.arange(n)).cast(pa.string())
        spelled += [pc.binary_join_element_wise(sign, numbers, "") for sign in (",", "|" if side else ";", "")]
        base += 3 * n
    of_part = np.repeat(of_group[at], sizes[0] + sizes[1])
    offsets = np.searchsorted(of_part, np.arange(size + 1)).astype(np.int32)
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets), pa.concat_arrays(spelled).take(pa.array(part))), "")


def align_slice(rows: pa.RecordBatch, first_row: int, encoders: Encoders) -> pa.RecordBatch:
    """The alignment of each document, put together from its units."""
    texts = pc.fill_null(rows["text"], "")
    lists = encoders.units(texts)
    flat = lists.flatten().dictionary_encode()
    units, unit, doc = AlignedUnits(flat.dictionary, encoders), numpy(flat.indices).astype(np.int64), numpy(pc.list_parent_indices(lists)).astype(np.int64)
    size = len(rows)
    good = (np.bincount(doc, ~units.whole[unit], size) == 0) & numpy(pc.not_equal(texts, ""))

    def total(values: np.ndarray) -> np.ndarray:
        return np.where(good, np.bincount(doc, values[unit], size), 0).astype(np.int64)

    spelled = pc.binary_join(pa.ListArray.from_arrays(lists.offsets, units.described.take(flat.indices)), ";").to_pylist()
    seen = counted(pa.table({"doc": doc[good[doc]], "unit": unit[good[doc]], "n": np.ones(int(good[doc].sum()), np.int64)}), ["doc", "unit"], "n")
    own, n = numpy(seen["unit"]), units.starts[numpy(seen["unit"]) + 1] - units.starts[numpy(seen["unit"])]
    at = np.arange(n.sum()) + np.repeat(units.starts[own] - (np.cumsum(n) - n), n)
    links = pa.table({"doc": np.repeat(numpy(seen["doc"]), n), "pair": units.pair[at], "times": units.times[at] * np.repeat(numpy(seen["n"]), n)})
    links = counted(links, ["doc", "pair"], "times").sort_by([("doc", "ascending"), ("pair", "ascending")])
    offsets = pa.array(np.searchsorted(numpy(links["doc"]), np.arange(size + 1)).astype(np.int32))
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.arange(first_row, first_row + size)),
            rows["doc_id"],
            *[pa.array(total(x)) for x in (units.n_a, units.n_b, units.n_groups, units.n_links)],
            pa.array([sha256(s.encode()).hexdigest() if g else "" for s, g in zip(spelled, good, strict=True)]),
            pa.ListArray.from_arrays(offsets, pa.array(numpy(links["pair"]))),
            pa.ListArray.from_arrays(offsets, pa.array(numpy(links["times"]).astype(np.int32))),
        ],
        ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"],
    )


def align(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """Aligns the tokens of every document in ``docs`` (doc_id, text).

    Returns doc_id, the numbers of tokens (n_a, n_b), groups and links, a digest of the groups,
    ``n_best`` (links to a token's most widespread partner) and ``count_sum`` (over all links, in
    how many documents their pair is linked).
    """
    spark, key = docs.sparkSession, docs.schema["doc_id"].dataType
    with open(byte_level_file, encoding="utf-8") as f, open(piece_file, "rb") as g:
        files = spark.sparkContext.broadcast((f.read(), g.read()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders, row = Encoders(*files.value), TaskContext.get().partitionId() << 40
        for part in slices(batches, 1_500_000):
            yield align_slice(part, row, encoders)
            row += len(part)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pc.value_counts(batch["pairs"].flatten())
            yield pa.RecordBatch.from_arrays([found.field("values"), found.field("counts")], ["pair", "docs"])

    aligned = stored(docs.select(F.col("doc_id").cast("string"), "text").mapInArrow(encode, ALIGNED), "aligned")
    counts = stored(aligned.select("pairs").mapInArrow(count, "pair long, docs long").groupBy("pair").agg(F.sum("docs").alias("docs")), "pair-counts")

    pieces = sentencepiece.SentencePieceProcessor(model_proto=files.value[1]).vocab_size()
    a = F.expr(f"pair div {pieces}").alias("a")
    most = counts.groupBy(a).agg(F.max("docs").alias("most"))
    known = counts.select("pair", "docs", a).join(F.broadcast(most), "a").select("pair", "docs", (F.col("docs") == F.col("most")).alias("best"))
    least = (counts.agg(F.sum("docs")).first()[0] or 0) / FREQUENT
    table = known.where(F.col("docs") > least).toArrow().sort_by("pair")
    frequent = spark.sparkContext.broadcast(tuple(numpy(table[c]) for c in ("pair", "docs", "best")))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, docs_with, best = frequent.value
        for batch in batches:
            lists, times = batch["pairs"], numpy(batch["times"].flatten()).astype(np.int64)
            asked, doc = numpy(lists.flatten()), numpy(pc.list_parent_indices(lists))
            at = np.minimum(np.searchsorted(pair, asked), max(len(pair) - 1, 0))
            hit = pair[at] == asked if len(pair) else np.zeros(len(asked), bool)
            sums = [np.bincount(doc[hit], times[hit] * x[at[hit]], len(batch)).astype(np.int64) for x in (best, docs_with)]
            offsets = pa.array(np.searchsorted(doc[~hit], np.arange(len(batch) + 1)).astype(np.int32))
            left = [pa.ListArray.from_arrays(offsets, pa.array(x[~hit])) for x in (asked, times)]
            yield pa.RecordBatch.from_arrays([batch["row"], *map(pa.array, sums), *left], ["row", "n_best", "count_sum", "pairs", "times"])

    found = stored(aligned.select("row", "pairs", "times").mapInArrow(look_up, "row long, n_best long, count_sum long, pairs array<long>, times array<long>"), "pair-sums")
    rare = found.select("row", F.inline(F.arrays_zip("pairs", "times"))).toDF("row", "pair", "times").join(known.where(F.col("docs") <= least), "pair")
    rare = rare.select("row", F.when(F.col("best"), F.col("times")).otherwise(0).alias("n_best"), (F.col("docs") * F.col("times")).alias("count_sum"))
    sums = found.select("row", "n_best", "count_sum").unionByName(rare).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    texts = aligned.drop("pairs", "times").join(sums, "row")
    return texts.select(F.col("doc_id").cast(key), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
