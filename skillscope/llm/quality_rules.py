"""Quality rules on whole texts as a short-circuit cascade of Spark expressions.

A sample shows what each rule costs and how much it rejects. The rules then run
in the order of rejections per second, and a text stops at the first that it fails.
"""

from __future__ import annotations

import time
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 8

# Each rule names what is wrong with a text. It may use the text and its counts.
RULES = {
    "symbols": "100 * n_symbols > 8 * word_chars",
    "word_length": "word_chars < 2 * n_words or word_chars > 25 * n_words",
    "repeated_lines": r"10 * n_dup_lines > 6 * size(split(text, '\n'))",
    "upper_case": r"2 * char_length(regexp_replace(text, '[^\\p{Lu}]+', '')) > word_chars",
    "digits": r"3 * char_length(regexp_replace(text, '[^0-9]+', '')) > word_chars",
}


def with_counts(docs: DataFrame) -> DataFrame:
    """(doc_id, text, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) of whole texts.

    Null texts count as empty. A word is repeated if it lies in a window of eight
    words that occurs twice or more in its text. Windows are compared by a 64-bit hash.
    """
    # Every step that is used more than once is a column of its own, so that it is computed once.
    words = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", "text", F.array_remove(F.split("text", SPACE), "").alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = words.select(
        "doc_id", "text", F.size("words").cast("long").alias("n_words"), F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.char_length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"), lines.alias("lines"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("windows"))
    for step in (1, 2, 4):  # hashes of one word become those of two, four and eight
        counted = counted.withColumn("windows", F.transform("windows", lambda h, i: F.xxhash64(h, F.get("windows", i + step))))
    counted = counted.withColumn("windows", F.slice("windows", F.lit(1), F.greatest(F.lit(0), F.size("windows") - WINDOW + 1)))
    by_hash = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    ordered = counted.withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long")).withColumn(
        "by_hash", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), by_hash)).drop("lines", "windows")
    again = F.filter("by_hash", lambda w, i: (w["hash"] == F.get("by_hash", i - 1)["hash"]) | (w["hash"] == F.get("by_hash", i + 1)["hash"]))
    starts = ordered.withColumn("starts", F.sort_array(F.transform(again, lambda w: w["at"]))).drop("by_hash")
    covered = F.transform("starts", lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get("starts", i + 1) - at, F.lit(WINDOW))))
    return starts.withColumn("n_repeat_words", F.coalesce(F.aggregate(covered, F.lit(0).cast("long"), lambda total, n: total + n), F.lit(0))).drop("starts")


def order_rules(counted: DataFrame, rules: dict[str, str], sample_rows: int) -> list[str]:
    """Rule names by rejections per second, measured on about ``sample_rows`` rows with counts."""
    sample = counted.persist()
    try:
        def seconds(column: Column) -> tuple[float, int]:
            start = time.perf_counter()
            found = sample.agg(F.count_if(column)).first()[0]
            return time.perf_counter() - start, found

        seconds(F.lit(True))
        idle = seconds(F.lit(True))[0]
        rates = {}
        for name, rule in rules.items():
            cost, rejected = seconds(F.expr(rule))
            rates[name] = rejected / max(cost - idle, 1e-3)
        return sorted(rules, key=lambda name: (-rates[name], name))
    finally:
        sample.unpersist()


def judge(docs: DataFrame, rules: dict[str, str] = RULES, sample_rows: int = 3000) -> DataFrame:
    """Counts and verdict of every row: the columns of with_counts without the text, base_failed, failed_rule, kept.

    ``base_failed`` marks texts of under 20 words or with over 30 % repeated words;
    they are not kept and no further rule runs on them. ``failed_rule`` is the first
    failed rule in the measured order, null for kept texts; ``kept`` does not depend on that
    order. The sample only sets the order.
    """
    docs = docs.select("doc_id", "text")
    share = min(1.0, sample_rows / max(1, docs.count()))
    order = order_rules(with_counts(docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)), rules, sample_rows)
    counted = with_counts(docs).withColumn("base_failed", F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words"))
    cascade = reduce(lambda chain, name: chain.when(F.expr(rules[name]), name), order, F.when(F.col("base_failed"), "base"))
    return counted.withColumn("failed_rule", cascade).withColumn("kept", F.col("failed_rule").isNull()).drop("text")
