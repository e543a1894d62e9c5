"""The corpus pipeline from documents to packed sequences, on small made-up corpora."""

from __future__ import annotations

import random

import pytest
from corpus import SCHEMA, made_up_text, rows
from pyspark.sql import functions as F

import corpus_pipeline


def packed(spark, folder, documents):
    spark.createDataFrame(documents, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    return corpus_pipeline.run(spark, folder)


def documents(lang, n=50):
    rng = random.Random(11)
    return [(k, made_up_text(rng, rng.randint(60, 200)), lang, f"s{k % 3}", 1, "", "") for k in range(n)]


@pytest.mark.parametrize("lang", ["en", None])
def test_corpora_of_one_language_or_without_labels_stay(spark, scratch_dir, lang):
    spark.createDataFrame(documents(lang), SCHEMA).write.parquet(f"{scratch_dir}/documents.parquet")
    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, scratch_dir)
        assert docs.columns == SCHEMA.replace(" long", "").replace(" string", "").split(", ")
        assert {r["doc_id"] for r in docs.select("doc_id").collect()} == set(range(50)), name


def test_another_script_goes_where_one_language_is_known(spark, scratch_dir):
    made_up = [*documents("en"), (90, "привет мир " * 40, None, "s0", 1, "", ""), (91, "12 34", None, "s0", 1, "", "")]
    docs = corpus_pipeline.identify_language(spark, spark.createDataFrame(made_up, SCHEMA), scratch_dir)
    assert {r["doc_id"] for r in docs.select("doc_id").collect()} == set(range(50))


def test_copies_go_and_every_sequence_is_gapless(spark, scratch_dir):
    made_up = documents("en")
    copies = [(100 + k, made_up[0][1], "en", "s0", 1, "", "") for k in range(20)]
    out = packed(spark, scratch_dir, [*made_up, *copies, *[(1000 + r[0], *r[1:]) for r in rows(n=5)]])
    found = out.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end")).collect()
    assert found and all(r["n"] == r["end"] <= 4096 for r in found)
    kept = {r["doc_id"] for r in out.select("doc_id").distinct().collect()}
    assert len(kept & {0, *range(100, 120)}) <= 1 and len(kept & set(range(1, 50))) > 30


def test_an_empty_corpus(spark, scratch_dir):
    assert packed(spark, scratch_dir, []).count() == 0
