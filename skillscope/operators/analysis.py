"""Corpus-wide skill analyses over current postings: by domain, by month,
pairs of skills, pay per skill and frequent skills.

All of them start from the exploded boundary tags (one row per posting and
named skill), so the text is matched once per posting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skillscope.functions.text import PLACEHOLDER
from skillscope.functions.vocab import catalog_skills
from skillscope.operators.market import exact_percentiles, rank_demand
from skillscope.operators.skills import posting_skill_rows, tag_postings
from skillscope.session import written


def skill_posting_counts(current: DataFrame, catalog: DataFrame) -> DataFrame:
    """(skill, n_postings): current postings naming each skill."""
    return (posting_skill_rows(current.select("job_id", "description"), catalog)
            .groupBy("skill").agg(F.count(F.lit(1)).alias("n_postings")))


def skill_demand_by_domain(current: DataFrame, catalog: DataFrame, top_n: int = 10) -> DataFrame:
    kept = current.where(F.lower("job_domain") != PLACEHOLDER.lower())
    sizes = kept.groupBy("job_domain").agg(F.count(F.lit(1)).alias("_domain_n"))
    counts = (posting_skill_rows(kept.select("job_id", "job_domain", "description"), catalog,
                                 keep=["job_domain"])
              .groupBy("job_domain", "skill").agg(F.count(F.lit(1)).alias("n_postings")))
    ranked = rank_demand(counts, "job_domain", catalog, top_n)
    return (ranked.join(sizes, "job_domain")
            .select("job_domain", "rank", "skill", "n_postings",
                    (F.col("n_postings") / F.col("_domain_n")).alias("share")))


def skill_demand_by_month(current: DataFrame, catalog: DataFrame) -> DataFrame:
    month = F.date_format("listed_at", "yyyy-MM")
    dated = current.select("job_id", "description", month.alias("month"))
    sizes = dated.groupBy("month").agg(F.count(F.lit(1)).alias("month_postings"))
    counts = (posting_skill_rows(dated, catalog, keep=["month"])
              .groupBy("month", "skill").agg(F.count(F.lit(1)).alias("n_postings")))
    return (counts.join(sizes, "month")
            .select("month", "skill", "n_postings", "month_postings",
                    (F.col("n_postings") / F.col("month_postings")).alias("share")))


def skill_counts(current: DataFrame, catalog: DataFrame) -> DataFrame:
    """(skill_a, skill_b, n): postings naming skill_a alone (skill_b null) or both.

    One pass over the tags: each posting emits one row per named skill and
    one per unordered pair of named skills (pairs are formed inside the
    posting's tag array, at most the catalog size), then all are counted with
    map-side combining. The result is bounded by the catalog squared.
    """
    # Tags come in catalog order, so a < b in the array means a has the lower ordinal.
    return pair_counts(tag_postings(current.select("job_id", "description"), catalog, keep=["job_id"]))


def pair_counts(sets: DataFrame) -> DataFrame:
    """The same from any rows with an array ``skills``, whose order is the same in all rows."""
    rows = sets.select(F.explode_outer(F.expr(
        "concat(transform(skills, s -> named_struct('a', s, 'b', CAST(NULL AS STRING))), "
        "flatten(transform(sequence(1, greatest(size(skills) - 1, 1)), i -> "
        "transform(slice(skills, i + 1, greatest(size(skills) - i, 0)), b -> "
        "named_struct('a', skills[i - 1], 'b', b)))))")).alias("p"))
    return (rows.where(F.col("p.a").isNotNull())
            .groupBy(F.col("p.a").alias("skill_a"), F.col("p.b").alias("skill_b"))
            .agg(F.count(F.lit(1)).alias("n")))


def cooccurrence_from_counts(counts: DataFrame) -> DataFrame:
    singles = counts.where(F.col("skill_b").isNull())
    a = singles.select("skill_a", F.col("n").alias("n_a"))
    b = singles.select(F.col("skill_a").alias("skill_b"), F.col("n").alias("n_b"))
    pairs = counts.where(F.col("skill_b").isNotNull()).withColumnRenamed("n", "n_both")
    out = pairs.join(a, "skill_a").join(b, "skill_b")
    return out.select("skill_a", "skill_b", "n_both", "n_a", "n_b",
                      (F.col("n_both") / (F.col("n_a") + F.col("n_b") - F.col("n_both")))
                      .alias("jaccard"))


def skill_cooccurrence(current: DataFrame, catalog: DataFrame) -> DataFrame:
    """Unordered skill pairs named by the same posting, with each skill's own count."""
    return cooccurrence_from_counts(skill_counts(current, catalog))


def pay_by_skill(current: DataFrame, catalog: DataFrame) -> DataFrame:
    paid = current.where(F.col("pay").isNotNull()).select("job_id", "pay_period", "pay", "description")
    rows = posting_skill_rows(paid, catalog, keep=["pay_period", "pay"])
    stats = rows.groupBy("skill", "pay_period").agg(
        F.count(F.lit(1)).alias("n"), F.avg("pay").alias("mean_pay"),
        F.min("pay").alias("min_pay"), F.max("pay").alias("max_pay"))
    med = exact_percentiles(rows, ["skill", "pay_period"], "pay", [0.5]).drop("n")
    return (stats.join(med, ["skill", "pay_period"])
            .select("skill", "pay_period", "n", "mean_pay", F.col("_q0").alias("median_pay"),
                    "min_pay", "max_pay"))


def frequent_skills(current: DataFrame, catalog: DataFrame, support: float = 0.01) -> DataFrame:
    """Skills named by at least ``support`` of current postings.

    The catalog bounds the number of counters, so exact counts cost no more
    than a sketch would; the reported counts are exact.
    """
    n = current.count()
    counts = skill_posting_counts(current, catalog)
    return (counts.where(F.col("n_postings") >= F.lit(support * n))
            .select("skill", F.col("n_postings").cast("double").alias("count_est")))


def skill_demand_trend(current: DataFrame, catalog: DataFrame) -> DataFrame:
    """Month-over-month change of each skill's share of that month's postings.

    Per skill, months are ordered and compared with the previous listing
    month present in the data (a window per skill, bounded by the months).
    A skill absent in a month has share 0 there.
    """
    monthly = skill_demand_by_month(current, catalog)
    months = monthly.select("month", "month_postings").distinct()
    # Every month row expanded over the catalog's skills (a bounded list).
    names = [s for s, _ in catalog_skills(catalog)]
    grid = months.select("month", "month_postings",
                         F.explode(F.array(*[F.lit(n) for n in names])).alias("skill"))
    full = (grid.join(monthly.select("month", "skill", "n_postings"), ["month", "skill"], "left")
            .withColumn("n_postings", F.coalesce("n_postings", F.lit(0)).cast("long"))
            .withColumn("share", F.col("n_postings") / F.col("month_postings")))
    # Skills named in no month at all are left out.
    named = monthly.select("skill").distinct()
    full = full.join(named, "skill", "left_semi")
    w = Window.partitionBy("skill").orderBy("month")
    return full.select(
        "month", "skill", "n_postings", "share",
        F.lag("share").over(w).alias("previous_share"),
        (F.col("share") - F.lag("share").over(w)).alias("change"))


def skill_demand_forecast(current: DataFrame, catalog: DataFrame, weeks: int = 4, memory: float = 0.8) -> DataFrame:
    """Each catalog skill's share of new postings in the last ``weeks`` weeks and the next ones, with forecasts.

    The forecast is the skill's mean weekly share, where every week counts ``memory`` times as much as the one after it.
    The last weeks are forecast from the weeks before them alone, which shows how good it is; the coming ones
    from all. Weeks of seven days are counted back from the latest listing day; an incomplete first one is
    left out. Without any posting there are no rows; without earlier weeks the forecast is 0.
    """
    tagged = tag_postings(current.select("listed_at", "description"), catalog, keep=["listed_at"])
    # A null skill counts the day's postings. At most one row per day and skill.
    daily = written(tagged.select(F.to_date("listed_at").alias("day"), F.explode(F.array_append("skills", F.lit(None))).alias("skill"))
                    .groupBy("day", "skill").agg(F.count(F.lit(1)).alias("n")), "daily-demand")
    span = daily.agg(F.max("day").alias("latest"), F.min("day").alias("earliest")).where("latest is not null").select(
        "latest", F.floor((F.datediff("latest", "earliest") + 1) / 7).cast("int").alias("complete"))
    weekly = daily.join(F.broadcast(span), F.col("day") <= F.col("latest")).groupBy(  # one row, the dates
        F.floor(F.datediff("latest", "day") / 7).cast("int").alias("week"), "skill").agg(F.sum("n").alias("n"))
    totals = weekly.where("skill is null").select("week", F.col("n").alias("total"))
    grid = catalog.select("skill").distinct().join(F.broadcast(span)).select(
        "skill", "latest", "complete", F.explode(F.sequence(F.lit(0), F.greatest("complete", F.lit(weeks)) - 1)).alias("week"))
    shares = grid.join(weekly.where("skill is not null"), ["skill", "week"], "left").join(totals, "week", "left").withColumn(
        "share", F.coalesce(F.col("n") / F.col("total"), F.lit(0.0)))

    def forecast(first: int) -> Column:
        weight = F.when((F.col("week") >= first) & (F.col("week") < F.col("complete")), F.pow(F.lit(memory), F.col("week") - first))
        return F.coalesce(F.sum(weight * F.col("share")) / F.sum(weight), F.lit(0.0))

    per_skill = shares.groupBy("skill", "latest").agg(
        forecast(weeks).alias("_held_back"), forecast(0).alias("_coming"),
        F.map_from_entries(F.collect_list(F.when(F.col("week") < weeks, F.struct("week", "share")))).alias("_actual"))
    rows = per_skill.withColumn("week", F.explode(F.sequence(F.lit(-weeks), F.lit(weeks - 1))))
    return rows.select("skill", F.date_sub("latest", F.col("week") * 7 + 6).alias("week_start"), F.try_element_at("_actual", F.col("week")).alias("actual_share"),
                       F.when(F.col("week") >= 0, F.col("_held_back")).otherwise(F.col("_coming")).alias("predicted_share"))
