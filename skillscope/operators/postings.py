"""The current-postings view of the scrape feed, and feed audits.

The feed holds one row per scrape, so a posting can appear many times (exact
repeats, re-scrapes with grown counters, late rows). The market and gap jobs
read ``current_postings``: the latest scrape of each job_id with placeholder
text normalized and pay parsed to a number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skillscope.functions.money import pay_lenient, pay_strict
from skillscope.functions.text import is_blank, is_placeholder, normalize_field, strip
from skillscope.sources.tables import POSTING_COLUMNS, VOCABULARY_LIMIT, bounded_count

NORMALIZED_TEXT = ["title", "description", "pay_period", "work_type", "job_location",
                   "level", "job_domain"]

CURRENT_COLUMNS = [
    "job_id", "title", "description", "pay_period", "work_type", "job_location", "level",
    "job_domain", "pay", "applies", "remote_allowed", "views", "sponsored", "company_id",
    "ben_pack_id", "listed_at", "scraped_at",
]

# Tie-break between scrapes of one job_id with the same scraped_at: the raw
# columns in table order, ascending, nulls first.
TIE_BREAK = [c for c in POSTING_COLUMNS if c not in ("job_id", "scraped_at")]


def latest_scrape(feed: DataFrame) -> DataFrame:
    """One raw row per job_id: the greatest scraped_at, ties by the other columns.

    ``row_number() == 1`` lets Spark keep only the best row of each job_id in
    every map partition before the shuffle, so re-scrapes and a hot job_id
    are reduced early.
    """
    w = Window.partitionBy("job_id").orderBy(
        F.col("scraped_at").desc(), *[F.col(c).asc_nulls_first() for c in TIE_BREAK])
    return (feed.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def normalize_current(rows: DataFrame, columns: list[str] = CURRENT_COLUMNS) -> DataFrame:
    """Project raw feed rows to columns of the current-postings schema (normalized text, numeric pay)."""
    exprs = []
    for c in columns:
        if c in NORMALIZED_TEXT:
            exprs.append(normalize_field(c).alias(c))
        elif c == "pay":
            exprs.append(pay_strict("compensation").alias("pay"))
        else:
            exprs.append(F.col(c))
    return rows.select(*exprs)


def current_postings(feed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One normalized row per job_id from its latest scrape, with all columns or only those given.

    With ``columns``, the others are neither read nor shuffled: scrapes of one job_id at the same time nearly always
    agree in what is asked for. Only where they do not, whole rows decide which scrape counts.
    """
    if columns is None:
        return normalize_current(latest_scrape(feed.select(*POSTING_COLUMNS)))
    needed = dict.fromkeys(["job_id", "scraped_at", *("compensation" if c == "pay" else c for c in columns)])
    by_time = Window.partitionBy("job_id").orderBy(F.col("scraped_at").desc())
    latest = feed.select(*needed).withColumn("_rank", F.rank().over(by_time)).where(F.col("_rank") == 1)
    state = F.struct(*columns)
    # The same partitioning serves the window and the groups.
    seen = normalize_current(latest, list(dict.fromkeys(["job_id", *columns]))).groupBy("job_id").agg(
        F.min(state).alias("least"), F.max(state).alias("most"))
    agree = F.col("least").eqNullSafe(F.col("most"))
    agreed, open_ids = seen.where(agree).select("least.*"), seen.where(~agree).select("job_id")
    n_open = bounded_count(open_ids, VOCABULARY_LIMIT)
    if not n_open:
        return agreed
    ids = F.broadcast(open_ids) if n_open <= VOCABULARY_LIMIT else open_ids
    decided = latest_scrape(feed.select(*POSTING_COLUMNS).join(ids, "job_id", "left_semi"))
    return agreed.unionByName(normalize_current(decided, columns))


def posting_history(feed: DataFrame) -> DataFrame:
    """Every version of each posting with the time it was in force.

    A scrape opens a new version when anything but the view and application counters
    differs from the scrape before. ``valid_to`` is null for the version in force now. All steps
    share one shuffle and sort by job_id.
    """
    scrapes = Window.partitionBy("job_id").orderBy("scraped_at", *[F.col(c).asc_nulls_first() for c in TIE_BREAK])
    # Of scrapes at the same time, the first in tie-break order counts.
    chosen = (feed.select(*POSTING_COLUMNS).withColumn("_before", F.lag("scraped_at").over(scrapes))
              .where(F.col("_before").isNull() | (F.col("_before") < F.col("scraped_at"))))
    kept = [c for c in CURRENT_COLUMNS if c not in ("job_id", "scraped_at", "applies", "views")]
    in_time = Window.partitionBy("job_id").orderBy("scraped_at")
    state = F.struct(*kept)
    rows = normalize_current(chosen).withColumn("_same", F.coalesce(state.eqNullSafe(F.lag(state).over(in_time)), F.lit(False)))
    numbered = rows.withColumn("version", F.sum(F.when(F.col("_same"), 0).otherwise(1)).over(in_time).cast("int"))
    sizes = numbered.withColumn("n_scrapes", F.count(F.lit(1)).over(Window.partitionBy("job_id", "version")))
    return sizes.where(~F.col("_same")).select(
        "job_id", "version", F.col("scraped_at").alias("valid_from"), F.lead("scraped_at").over(in_time).alias("valid_to"), *kept, "n_scrapes")


def bad_pay() -> Column:
    """True for raw rows that state pay which cannot be read."""
    comp = strip("compensation")
    return comp.isNotNull() & (comp != "") & pay_strict("compensation").isNull()


def with_reasons(feed: DataFrame) -> DataFrame:
    """The feed with ``reasons``: why the market and gap jobs cannot use a row fully; empty for clean rows."""
    no_desc = is_blank("description")
    no_title = is_blank("title") | is_placeholder("title")
    reasons = F.array_compact(F.array(
        F.when(bad_pay(), F.lit("bad_pay")),
        F.when(no_desc, F.lit("no_description")),
        F.when(no_title, F.lit("no_title")),
    ))
    return feed.withColumn("reasons", reasons)


def validate_postings(feed: DataFrame, out_dir: str) -> DataFrame:
    """Keep flagged rows apart from clean ones; return the flags per job_id, scrape and reason.

    One pass writes whole rows to the new folder ``out_dir``, the flagged ones under ``flagged=true`` with
    their reasons and the clean ones under ``flagged=false``.
    """
    judged = with_reasons(feed).withColumn("flagged", F.size("reasons") > 0)
    judged.write.partitionBy("flagged").parquet(out_dir)
    return (feed.sparkSession.read.schema(judged.schema).parquet(out_dir).where("flagged")
            .select("job_id", "scraped_at", F.explode("reasons").alias("reason"))
            .groupBy("job_id", "scraped_at", "reason")
            .agg(F.count(F.lit(1)).alias("n_rows")))


def compare_pay_parsers(feed: DataFrame) -> DataFrame:
    """Each distinct compensation text with its row count and both parsers' values."""
    counted = feed.groupBy("compensation").agg(F.count(F.lit(1)).alias("n_rows"))
    strict = pay_strict("compensation")
    lenient = pay_lenient("compensation")
    return counted.select(
        "compensation", "n_rows",
        strict.alias("strict"), lenient.alias("lenient"),
        F.coalesce(strict == lenient, strict.isNull() & lenient.isNull()).alias("agree"))
