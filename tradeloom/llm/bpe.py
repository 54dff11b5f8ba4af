"""Byte-pair encoding and decoding through a table of distinct words.

Spark splits whole texts at white space and counts the distinct words. Those with a share of all
words that only so many can have form a table, in which each is encoded once; every task gets the
table and puts the ids in the places of the words. A rarer word stands in few places, and is encoded
there, once for many documents, as each task remembers what it has met: that costs less than sending
it to a table and back. No merge crosses white space, so this gives exactly the ids of encoding the
whole text. Ids are decoded by their places in the list of pieces, which is fixed and small.

Defined results: a null text is an empty one, without tokens; special tokens in a text
are encoded as the tokenizer does; repeated rows and ids are all returned.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tradeloom.llm.phrases import slices
from tradeloom.llm.stored import stored

#: Texts are taken in slices of about so many characters.
SLICE_CHARS = 2_000_000

#: A word with more than the number of all words divided by this is in the table; there are fewer than this many.
FREQUENT = 200_000

#: A task that remembers more than so many words starts again with the table.
REMEMBERED = 1_000_000


def load(definition: str) -> Tokenizer:
    """A tokenizer that uses one thread, as a Spark task has one core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def split_words(texts: pa.Array) -> pa.ListArray:
    """The words of each text; ends of white space may give empty ones, which have no tokens."""
    return pc.split_pattern_regex(pc.fill_null(texts, ""), "[ \\t\\n\\x0b\\x0c\\r]+")


def encode_words(words: pa.Array, tokenizer: Tokenizer, at_once: int = 5_000) -> pa.ListArray:
    parts = [pa.array([], pa.list_(pa.int32()))]
    for i in range(0, len(words), at_once):
        found = tokenizer.encode_batch_fast(words[i : i + at_once].to_pylist(), add_special_tokens=False)
        parts.append(pa.array([e.ids for e in found], pa.list_(pa.int32())))
    return pa.concat_arrays(parts)


class KnownWords:
    """The ids of words: those of a table, and of rarer words since they were first met."""

    def __init__(self, words: pa.Array, ids: pa.ListArray, tokenizer: Tokenizer):
        self.table = self.words, self.ids = words, ids.cast(pa.list_(pa.int32()))
        self.tokenizer = tokenizer

    def encode(self, words: pa.Array) -> pa.ListArray:
        """The ids of distinct ``words``."""
        if len(self.words) > REMEMBERED:
            self.words, self.ids = self.table
        place = pc.index_in(words, value_set=self.words)
        new = pc.is_null(place)
        at = place.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        rare = words.filter(new)
        at[new.to_numpy(zero_copy_only=False)] = np.arange(len(rare)) + len(self.words)
        self.words = pa.concat_arrays([self.words, rare])
        self.ids = pa.concat_arrays([self.ids, encode_words(rare, self.tokenizer)])
        return self.ids.take(pa.array(at))


def frequent_words(docs: DataFrame, definition: str) -> pa.Table:
    """The table of frequent words (word, ids)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, SLICE_CHARS):
            found = pc.value_counts(split_words(part["text"]).flatten())
            yield pa.RecordBatch.from_arrays([found.field("values"), found.field("counts")], ["word", "n"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load(definition)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["word"], encode_words(batch["word"], tokenizer)], ["word", "ids"])

    words = stored(docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")), "words")
    least = (words.agg(F.sum("n")).first()[0] or 0) / FREQUENT
    return words.where(F.col("n") > least).select("word").mapInArrow(encode, "word string, ids array<int>").toArrow().combine_chunks()


def joined(lists: pa.ListArray, table: pa.Array, sign: str) -> pa.Array:
    """Each list's entries looked up in ``table`` and joined by ``sign``."""
    return pc.binary_join(pa.ListArray.from_arrays(lists.offsets, table.take(lists.values)), sign)


def encode_documents(docs: DataFrame, tokenizer_file: str, columns: str, describe: Callable[[Tokenizer], Callable]) -> DataFrame:
    """Encodes every document of ``docs`` (doc_id, text).

    ``describe`` takes a task's tokenizer and returns what turns the ids of distinct words, the
    word in every place and each document's first place into ``columns``.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    table, key = frequent_words(docs, definition), docs.schema["doc_id"].dataType
    known = docs.sparkSession.sparkContext.broadcast(tuple(pa.concat_arrays([*table[c].chunks, pa.array([], table.schema.field(c).type)]) for c in ("word", "ids")))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load(definition)
        describe_words = describe(tokenizer)
        table = KnownWords(*known.value, tokenizer)
        for part in slices(batches, SLICE_CHARS):
            lists = split_words(part["text"])
            flat = lists.flatten().dictionary_encode()
            found = describe_words(table.encode(flat.dictionary), flat.indices, lists.offsets)
            yield pa.RecordBatch.from_arrays([part["doc_id"], *found.values()], ["doc_id", *found])

    found = docs.select(F.col("doc_id").cast("string"), "text").mapInArrow(encode, f"doc_id string, {columns}")
    return found.withColumn("doc_id", F.col("doc_id").cast(key))


def encode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """doc_id and the token ids of every document."""

    def describe(_: Tokenizer) -> Callable:
        def ids_of(ids: pa.ListArray, words: pa.Array, starts: pa.Array) -> dict[str, pa.Array]:
            each = ids.take(words)
            return {"ids": pa.ListArray.from_arrays(each.offsets.take(starts), each.values)}

        return ids_of

    return encode_documents(docs, tokenizer_file, "ids array<int>", describe)


def encode_and_decode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """doc_id, n_tokens and SHA-256 digests of the ids and of the decoded text."""

    def describe(tokenizer: Tokenizer) -> Callable:
        pieces = tokenizer.get_vocab(with_added_tokens=True)
        spelled = [""] * (max(pieces.values()) + 1)
        for piece, i in pieces.items():
            spelled[i] = piece
        tables = {"ids_sha256": pa.array([str(i) for i in range(len(spelled))]), "decoded_sha256": pa.array(spelled)}

        def digests(ids: pa.ListArray, words: pa.Array, starts: pa.Array) -> dict[str, pa.Array]:
            """Of each text's tokens joined by spaces, made from each distinct word's own."""
            n = pc.list_value_length(ids).take(words).to_numpy(zero_copy_only=False)
            filled = words.filter(pa.array(n > 0))
            ends, first = np.r_[0, np.cumsum(n)], starts.to_numpy()
            of_filled = pa.array(np.r_[0, np.cumsum(n > 0)][first].astype(np.int32))
            out = {"n_tokens": pa.array(np.diff(ends[first]).astype(np.int64))}
            for name, table in tables.items():
                texts = pc.binary_join(pa.ListArray.from_arrays(of_filled, joined(ids, table, " ").take(filled)), " ")
                out[name] = pa.array([sha256(t.as_buffer()).hexdigest() for t in texts])
            return out

        return digests

    return encode_documents(docs, tokenizer_file, "n_tokens long, ids_sha256 string, decoded_sha256 string", describe)
