"""One function per corpus job, each over the whole tables in a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.llm import alignment, bpe, html_text, language, lines, lm, mixing, neighbours, phrases, quality, sharding, simhash, warc
from tradeloom.session import run_dir


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def in_fold(key: str, folds: int, fold: int) -> Column:
    """Whether a row is in one of ``folds`` parts, dealt by the CRC-32 of its key; false for null."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds == fold, F.lit(False))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix of all sources takes from each document."""
    plan = mixing.plan_mix(table(spark, tables_dir, "documents").select("doc_id", "text", "source"))
    return plan.select("doc.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deals all documents to 16 shards of near-equal bytes."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, tables_dir, "documents").select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    records = docs.withColumn("vslot", sharding.slot_of("doc_id", "text_crc32"))
    out = run_dir(spark, "shard-slots")
    sharding.slot_bytes(records).coalesce(1).write.parquet(f"{out}/slots")
    slots = spark.read.parquet(f"{out}/slots")
    sharding.write_map(sharding.assign_slots(slots, 16), f"{out}/map", 1)
    placed = sharding.shard_records(records, slots, sharding.read_map(spark, f"{out}/map", 1))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("position").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule statistics and verdict of every document."""
    found = quality.judge_documents(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))
    return found.select("doc_id", *quality.COUNTS, "base_failed", "kept", "anomaly")


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three of four parts of the documents."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang").withColumn("held_out", in_fold("doc_id", 4, 2))
    model = language.learn_languages(docs.where("doc_id is not null and not held_out"))
    found = docs.select("doc_id", "held_out", language.language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.margin").alias("score"))


def group_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and group of near-copies of every document."""
    found = simhash.with_component_ids(simhash.near_copies(table(spark, tables_dir, "documents").select("doc_id", "text")))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest rows of every hundredth embedding."""
    return neighbours.nearest(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = table(spark, tables_dir, "pages").select("page_id", "url", html_text.extract_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives every page, reads the archive back and describes each record."""
    out = run_dir(spark, "archive")
    warc.write_archive(table(spark, tables_dir, "pages"), out)
    records = warc.read_archive(spark, out)
    return records.select(
        "page_id",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        warc.base32_sha1(F.col("payload")).alias("payload_digest"),
        warc.field("WARC-Type").alias("record_type"),
        F.regexp_extract(warc.field("WARC-Refers-To"), r"(-?\d+)>$", 1).cast("long").alias("refers_to"),
    )


def encode_texts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encodes every document, decodes it again and returns digests of both."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    found = bpe.encode_and_decode(table(spark, tables_dir, "documents"), os.path.join(folder, "word_bpe_49k.json"))
    return found.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def score_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document, by a model of four of five parts of the documents."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = in_fold("doc_id", 5, 1)
    found = lm.score_texts(docs, F.col("doc_id").isNotNull() & ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def drop_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that it shares with many, as a digest."""
    found = lines.drop_shared_lines(table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc.doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def mine_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.collocations(table(spark, tables_dir, "documents").select("text", "lang"))


def align_tokenizers(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    files = [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return alignment.align(table(spark, tables_dir, "documents").select("doc_id", "text"), *files)
