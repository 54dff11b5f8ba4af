"""All stages of the corpus pipeline over a small table set."""

import os

import corpus_pipeline
from tokenizers import Tokenizer
from tradeloom.llm import quality


def test_stages_in_a_row(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = given = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == given.columns
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    assert kept["near_copies"] < kept["language"] <= kept["quality"] < {r.doc_id for r in given.collect()}
    judged = quality.judge_documents(given, spark.read.parquet(f"{folder}/labels.parquet"))
    assert kept["quality"] == {r.doc_id for r in judged.where("kept").collect()}
    texts = {r.doc_id: r.text for r in given.collect()}
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoded = corpus_pipeline.run(spark, folder).collect()
    assert sorted(r.doc_id for r in encoded) == sorted(r.doc_id for r in docs.collect())
    assert all(r.ids == tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids for r in encoded)
