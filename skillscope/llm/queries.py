"""Whole-table jobs over a folder of Parquet tables: each applies one operator with its production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skillscope.llm import (
    byte_bpe, centroid_clusters, chat_format, decontaminate, language_id, license_scan, quality_classifier, quality_rules, shingle_join, suffix_dedup,
    top_matches, url_rules,
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """The fifth of all documents that models never learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document."""
    ranks = byte_bpe.read_ranks(rank_file())
    decoded = byte_bpe.decode(byte_bpe.encode(table(spark, data_dir, "documents"), ranks), ranks)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from labelled documents that are not held out."""
    docs = table(spark, data_dir, "documents")
    labels = table(spark, data_dir, "labels").where(~held_out())
    model = quality_classifier.fit(docs, labels)
    return quality_classifier.score(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from documents that are not held out."""
    docs = table(spark, data_dir, "documents")
    model = language_id.fit(docs.where(~held_out()))
    return language_id.predict(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts, base check and rule verdict of every document."""
    return quality_rules.judge(table(spark, data_dir, "documents"))


# Crawl scope: (host, path, verdict). A rule covers all subdomains.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crawl-scope rule that decides on every page's URL."""
    return url_rules.judge(table(spark, data_dir, "pages"), spark.createDataFrame(URL_RULES, "host string, path string, verdict string"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of turns (conv_id, turn, role, text), read back from the formatted conversations."""
    parts = chat_format.text_part(F.coalesce("text", F.lit("")))
    formatted = chat_format.format_conversations(turns.select("conv_id", "turn", "role", parts.alias("parts"))).select(
        "conv_id", chat_format.formatted_text(F.col("segments")).alias("formatted"), chat_format.loss_text(F.col("segments")).alias("loss"))
    read = formatted.withColumn("turns", chat_format.read_turns(F.col("formatted")))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                       F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       F.char_length("formatted").cast("long").alias("formatted_chars"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every place in the documents that holds a benchmark item, exactly or with a few edits."""
    return decontaminate.find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every license notice in the documents, with its coverage and place."""
    return license_scan.find_licenses(table(spark, data_dir, "documents"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return shingle_join.join_similar(table(spark, data_dir, "documents"))


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages that earlier documents hold."""
    return suffix_dedup.without_repeats(table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The k-means cluster of every embedding vector, with how tight the clusters are."""
    return centroid_clusters.with_inertia(centroid_clusters.cluster(table(spark, data_dir, "embeddings")))


def vector_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vectors most similar to each hundredth one, searched among all."""
    vectors = table(spark, data_dir, "embeddings")
    return top_matches.top_matches(vectors.where("vec_id % 100 = 0"), vectors)
