"""Corpus queries: each applies one operator to its whole table.

Every function takes a Spark session and the folder that holds the tables as
Parquet, and returns one row for each document, page, piece or match.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.llm import (
    centroids, compression, conversation_trie, cover_tree, language, license_scan, line_dedup, masked_lm, mixing, packing,
    quality, simhash, url_filter,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def run_license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in each document."""
    return license_scan.scan_licenses(_table(spark, folder, "documents"))


def run_url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url may be used, by rule or by its host's standing among linked hosts."""
    return url_filter.judge_urls(_table(spark, folder, "pages"))


def run_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix with set source weights takes."""
    return mixing.taken_words(mixing.mix_sources(_table(spark, folder, "documents")))


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and the group of near-duplicates it belongs to."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def run_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each tokenised document lies in the packed sequences."""
    packed = packing.pack_documents(_table(spark, folder, "documents"))
    return packed.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def run_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts of each document and whether it is kept."""
    return quality.judge_documents(_table(spark, folder, "documents"))


def run_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without later copies of passages that other documents hold."""
    return line_dedup.without_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text"))


def learnable(documents: DataFrame) -> DataFrame:
    """Documents that language samples may be taken from; a fixed quarter is held out."""
    return documents.where(~_held_out())


def _id_hash(name: str) -> Column:
    return F.crc32(F.col(name).cast("string").cast("binary"))


def _held_out() -> Column:
    return _id_hash("doc_id") % 4 == 2


def run_language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document."""
    documents = _table(spark, folder, "documents")
    judged = language.predict_language(documents, language.labelled_sample(learnable(documents)))
    return judged.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def run_lm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How usual each document's words are in their surroundings."""
    documents = _table(spark, folder, "documents")
    return masked_lm.score_documents(documents, *masked_lm.learn(documents))


def run_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = cover_tree.scaled_vectors(_table(spark, folder, "embeddings"))
    return cover_tree.exact_top_k(vectors, vectors.where("vec_id % 50 = 0"), 5)


def run_centroid_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's cluster after ten rounds of eight moving centroids, with the clusters' inertia."""
    vectors = centroids.integer_vectors(_table(spark, folder, "embeddings"), "vec_id", "embedding", 64, 1024)
    clustered, final = centroids.cluster_vectors(vectors, "vec_id", centroids.first_centroids(vectors, "vec_id", 8, 3), 10)
    sums = clustered.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).collect()
    inertia = {r["cluster"]: r["cluster_inertia"] for r in sums}
    by_cluster = spark.createDataFrame(
        [(k, inertia.get(k, 0), sum(inertia.values()), hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
         for k, c in enumerate(final)],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return clustered.join(F.broadcast(by_cluster), "cluster").select("vec_id", "cluster", "distance", *by_cluster.columns[1:])


def run_quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is good text, learned from two thirds of the labels."""
    documents, held_out = _table(spark, folder, "documents"), _id_hash("doc_id") % 3 == 1
    labels = _table(spark, folder, "labels").where(~held_out).select("doc_id", F.col("quality").alias("good"))
    model = compression.learn_quality(documents.where(~held_out), labels)
    scored = compression.score_quality(documents, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted")
    )


def run_conversation_trie(spark: SparkSession, folder: str) -> DataFrame:
    """Tree of conversation openings, after each conversation took up to eight first turns from
    the first of its five neighbours."""
    turns = conversation_trie.conversation_turns(_table(spark, folder, "conversations"))
    shared = conversation_trie.with_shared_openings(turns, 5, _id_hash("conv_id") % 9, 8)
    return conversation_trie.prefix_tree(shared).withColumnRenamed("saved", "saved_tokens")
