"""Ranked full-text search: the postings that fit each search best, for all searches in one job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillscope.functions.ranking import top_k
from skillscope.functions.text import PLACEHOLDER, strip
from skillscope.functions.vocab import bounded_broadcast
from skillscope.session import written

WORD = r"[\p{L}\p{M}\p{Nd}+#]+"
# BM25: how fast repeats of a word stop counting, and how much long texts are marked down.
SATURATION, LENGTH_SHARE = 1.2, 0.75


def words_of(text: Column) -> Column:
    """Lower-case words of a text: runs of letters, marks, digits, '+' and '#'."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def word_counts(current: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """(job_id, length, word, n) for the words of ``vocabulary``, and one row per posting with the word ''.

    Only these words leave the task that reads a text. The row with '' keeps postings that have none of them, for the
    number and the mean length of all postings.
    """
    title, description = (F.when(F.col(c) == PLACEHOLDER, "").otherwise(F.col(c)) for c in ("title", "description"))
    texts = current.select("job_id", words_of(F.concat_ws(" ", title, description)).alias("_words"))
    rows = texts.select("job_id", F.size("_words").alias("length"), F.explode(F.concat(F.array(F.lit("")), "_words")).alias("word"))
    wanted = vocabulary.unionByName(vocabulary.sparkSession.createDataFrame([("",)], "word string"))
    return rows.join(bounded_broadcast(wanted), "word", "left_semi").groupBy("job_id", "length", "word").agg(F.count(F.lit(1)).alias("n"))


def search_postings(current: DataFrame, searches: DataFrame, top_n: int = 10) -> DataFrame:
    """The ``top_n`` postings per search text (column ``search``) with the highest BM25 score over title and description.

    Searches are compared in lower case and stripped; null and blank ones are left out, and so are postings that
    share no word with a search. Equal scores go by job_id.
    """
    text = strip(F.lower("search"))
    terms = (searches.select(text.alias("search")).where(F.col("search") != "").distinct()
             .select("search", F.explode(F.array_distinct(words_of(F.col("search")))).alias("word")))
    terms = written(terms, "search-terms")
    counts = written(word_counts(current, terms.select("word").distinct()), "search-words")
    size = counts.where("word = ''").agg(F.count(F.lit(1)).alias("postings"), F.avg("length").alias("length")).first()
    holders = counts.where("word <> ''").groupBy("word").agg(F.count(F.lit(1)).alias("_holders"))
    rarity = F.log(1 + (size.postings - F.col("_holders") + 0.5) / (F.col("_holders") + 0.5))
    weighted = terms.join(holders, "word").select("search", "word", rarity.alias("_rarity"))
    damping = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / (size.length or 1.0))
    gain = F.col("_rarity") * (SATURATION + 1) * F.col("n") / (F.col("n") + damping)
    # Partitioned by posting before each meets its searches, so the many (search, posting) pairs are summed where they arise.
    scored = (counts.where("word <> ''").repartition("job_id").join(bounded_broadcast(weighted), "word")
              .groupBy("job_id", "search").agg(F.round(F.sum(gain), 6).alias("score")))
    return top_k(scored, ["search"], [F.col("score").desc(), F.col("job_id").asc()], top_n).select("search", "rank", "job_id", "score")
