"""Training corpus from raw documents, in stages that are each written before the next one reads them.

``run(spark, data_dir)`` reads documents, labels and benchmark from a folder of Parquet tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillscope.llm import byte_bpe, decontaminate, quality_classifier, shingle_join, suffix_dedup
from skillscope.llm.queries import rank_file, table
from skillscope.session import written

BATCH_ROWS = 1000


def in_small_batches(spark: SparkSession) -> None:
    """Have Spark send texts to Python in batches of few rows, whose buffers take less of an executor's memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier, learned from the labelled ones, accepts."""
    in_small_batches(spark)
    model = quality_classifier.fit(docs, table(spark, data_dir, "labels"))
    return quality_classifier.keep_good(docs, model)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest doc_id of every group of near copies."""
    in_small_batches(spark)
    return shingle_join.first_of_each_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the passages that earlier documents hold; n_chars follows the text."""
    in_small_batches(spark)
    kept = suffix_dedup.without_repeats(docs, whole_characters=True)
    text = F.when(F.col("n_removed") > 0, F.col("kept").cast("string")).otherwise(F.col("row.text"))
    changed = {"text": text, "n_chars": F.when(F.col("n_removed") > 0, F.char_length(text).cast("long")).otherwise(F.col("row.n_chars"))}
    return kept.select(*[changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    in_small_batches(spark)
    return decontaminate.without_leaks(docs, table(spark, data_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, with the text that they decode to."""
    in_small_batches(spark)
    return byte_bpe.encode(docs, byte_bpe.read_ranks(rank_file()), and_decode=True).select(
        "doc_id", "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("quality", drop_low_quality),
    ("near_copies", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The result of all stages on the table documents; each stage is written to the shared checkpoint folder."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
