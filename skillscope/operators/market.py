"""Market view per role: counts, pay, modes, distributions, top lists, skill demand.

Every function takes the current postings and a cleaned role table
(``clean_roles``) and answers for all roles in one job. Roles with no postings
keep a row where the report promises one (left joins from the role table).

Skill demand is computed without fanning postings out to roles first: postings
are tagged once, counted per (title, skill), and only those small counts are
joined to the title-to-role pairs. This is exact because a posting has one
title.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skillscope.functions.ranking import top_k
from skillscope.functions.text import PLACEHOLDER, strip
from skillscope.functions.vocab import first_rows, literal_map, lookup
from skillscope.operators.roles import join_roles, role_postings
from skillscope.operators.skills import posting_skill_rows
from skillscope.session import written

NOT_AVAILABLE = "Not available"
HIGH, MEDIUM = 0.66, 0.33


def priority_of(ratio: F.Column) -> F.Column:
    """High at a ratio of 0.66 or more, Medium at 0.33 or more, else Low."""
    return (F.when(ratio >= HIGH, F.lit("High"))
            .when(ratio >= MEDIUM, F.lit("Medium"))
            .otherwise(F.lit("Low")))


def rank_demand(counts: DataFrame, group: str, catalog: DataFrame, top_n: int = 10) -> DataFrame:
    """Top ``top_n`` skills per group by count (ties by first catalog ordinal) with priority."""
    ordinal = literal_map([(r["skill"], r["ordinal"]) for r in first_rows(catalog)])
    ranked = top_k(counts.withColumn("ordinal", lookup(ordinal, F.col("skill"))), [group],
                   [F.col("n_postings").desc(), F.col("ordinal").asc()], top_n)
    ratio = F.try_divide(F.col("n_postings"), F.max("n_postings").over(Window.partitionBy(group)))
    return ranked.select(group, "rank", "skill", "n_postings",
                         priority_of(F.coalesce(ratio, F.lit(0.0))).alias("priority"))


def title_skill_counts(current: DataFrame, catalog: DataFrame) -> DataFrame:
    """(title_key, skill, n_postings) over current postings; each posting counts a skill once."""
    keyed = current.select("job_id", "description", F.lower("title").alias("title_key"))
    return (posting_skill_rows(keyed, catalog, keep=["title_key"])
            .groupBy("title_key", "skill").agg(F.count(F.lit(1)).alias("n_postings")))


def skill_demand(current: DataFrame, roles: DataFrame, catalog: DataFrame, top_n: int = 10) -> DataFrame:
    """Per role: the ``top_n`` catalog skills named by most matching postings, with priority."""
    # Read several times from here on, and far smaller than the texts it comes from.
    per_title = written(title_skill_counts(current, catalog), "title-skills")
    return demand_from_counts(per_title, roles, catalog, top_n)


def demand_from_counts(per_title: DataFrame, roles: DataFrame, catalog: DataFrame, top_n: int = 10) -> DataFrame:
    """Skill demand per role from (title_key, skill, n_postings) counts."""
    per_role = (join_roles(per_title, roles)
                .groupBy("role", "skill").agg(F.sum("n_postings").alias("n_postings")))
    return rank_demand(per_role, "role", catalog, top_n)


def _role_frame(roles: DataFrame) -> DataFrame:
    return roles.select("role").distinct()


def role_summary(current: DataFrame, roles: DataFrame) -> DataFrame:
    """Per role: postings, mean pay, and the most common work type, level and location."""
    rp = role_postings(current, roles, ["job_id", "pay", "work_type", "level", "job_location"])
    base = rp.groupBy("role").agg(F.count(F.lit(1)).alias("num_postings"),
                                  F.avg("pay").alias("avg_pay"))
    fields = ["work_type", "level", "job_location"]
    stacked = rp.select("role", F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in fields])).alias("fv"))
    value = F.col("fv.value")
    valid = value.isNotNull() & (strip(value) != "") & (F.lower(strip(value)) != PLACEHOLDER.lower())
    counts = (stacked.where(valid)
              .groupBy("role", F.col("fv.field").alias("field"), value.alias("value"))
              .agg(F.count(F.lit(1)).alias("n")))
    modes = (top_k(counts, ["role", "field"], [F.col("n").desc(), F.col("value").asc()], 1)
             .groupBy("role").pivot("field", fields).agg(F.first("value")))
    out = (_role_frame(roles).join(base, "role", "left").join(modes, "role", "left"))
    return out.select(
        "role",
        F.coalesce("num_postings", F.lit(0)).cast("long").alias("num_postings"),
        "avg_pay",
        F.coalesce("work_type", F.lit(NOT_AVAILABLE)).alias("common_work_type"),
        F.coalesce("level", F.lit(NOT_AVAILABLE)).alias("common_level"),
        F.coalesce("job_location", F.lit(NOT_AVAILABLE)).alias("common_location"))


def salary_stats(current: DataFrame, roles: DataFrame) -> DataFrame:
    """Per role: count, mean, max and min of parseable pay; nulls when none."""
    return pay_stats(role_postings(current.where(F.col("pay").isNotNull()), roles, ["job_id", "pay"]), roles)


def pay_stats(role_pay: DataFrame, roles: DataFrame) -> DataFrame:
    """The same from rows of role and pay."""
    stats = role_pay.groupBy("role").agg(F.count(F.lit(1)).alias("n_with_pay"),
                                         F.avg("pay").alias("average_pay"),
                                         F.max("pay").alias("highest_pay"),
                                         F.min("pay").alias("lowest_pay"))
    return (_role_frame(roles).join(stats, "role", "left")
            .select("role", F.coalesce("n_with_pay", F.lit(0)).cast("long").alias("n_with_pay"),
                    "average_pay", "highest_pay", "lowest_pay"))


def value_distribution(current: DataFrame, roles: DataFrame, field: str) -> DataFrame:
    """Per role and exact value of ``field``: postings, ranked largest first (placeholders kept)."""
    rp = role_postings(current, roles, ["job_id", field])
    counts = rp.groupBy("role", field).agg(F.count(F.lit(1)).alias("n_postings"))
    return top_k(counts, ["role"], [F.col("n_postings").desc(), F.col(field).asc()], None) \
        .select("role", "rank", field, "n_postings")


def work_type_distribution(current: DataFrame, roles: DataFrame) -> DataFrame:
    return value_distribution(current, roles, "work_type")


def level_distribution(current: DataFrame, roles: DataFrame) -> DataFrame:
    return value_distribution(current, roles, "level")


def top_domains(current: DataFrame, roles: DataFrame, top_n: int = 6) -> DataFrame:
    """Per role: the ``top_n`` domains by postings, the placeholder left out."""
    kept = current.where(F.lower("job_domain") != PLACEHOLDER.lower())
    rp = role_postings(kept, roles, ["job_id", "job_domain"])
    counts = rp.groupBy("role", "job_domain").agg(F.count(F.lit(1)).alias("n_postings"))
    return top_k(counts, ["role"], [F.col("n_postings").desc(), F.col("job_domain").asc()], top_n) \
        .select("role", "rank", "job_domain", "n_postings")


def top_companies(current: DataFrame, roles: DataFrame, top_n: int = 5) -> DataFrame:
    """Per role: the ``top_n`` company ids by postings, shown as whole-number text."""
    rp = role_postings(current.where(F.col("company_id").isNotNull()), roles,
                       ["job_id", "company_id"])
    counts = rp.groupBy("role", "company_id").agg(F.count(F.lit(1)).alias("n_postings"))
    return (top_k(counts, ["role"], [F.col("n_postings").desc(), F.col("company_id").asc()], top_n)
            .select("role", "rank", F.col("company_id").cast("string").alias("company"), "n_postings"))


def sample_postings(current: DataFrame, roles: DataFrame, top_n: int = 10) -> DataFrame:
    """Per role: the ``top_n`` matching postings with the smallest job_id."""
    cols = ["job_id", "title", "work_type", "level", "job_location", "pay", "pay_period"]
    rp = role_postings(current, roles, cols)
    return (top_k(rp, ["role"], [F.col("job_id").asc()], top_n)
            .select("role", "rank", "job_id", "title", "work_type", "level",
                    F.col("job_location").alias("location"), "pay", "pay_period"))


def role_skill_demand(current: DataFrame, roles: DataFrame, catalog: DataFrame,
                      top_n: int = 10) -> DataFrame:
    """Per role: the required skills (top ``top_n`` by postings naming them) with priority."""
    return skill_demand(current, roles, catalog, top_n)


def pay_by_role_and_level(current: DataFrame, roles: DataFrame) -> DataFrame:
    rp = role_postings(current.where(F.col("pay").isNotNull()), roles, ["job_id", "level", "pay"])
    return rp.groupBy("role", "level").agg(
        F.count(F.lit(1)).alias("n_with_pay"), F.avg("pay").alias("average_pay"),
        F.max("pay").alias("highest_pay"), F.min("pay").alias("lowest_pay"))


def exact_percentiles(df: DataFrame, keys: list[str], value: str, qs: list[float]) -> DataFrame:
    """Exact linear-interpolation percentiles of ``value`` per group, fully distributed.

    Percentile q of n sorted values sits at 0-based position (n - 1) * q,
    between ranks floor and ceil. Values are counted per (group, value) with
    map-side combining and range-partitioned by (group, value), so a large
    group spans many partitions. Each row's rank range comes from a running
    count within its partition plus the counts of the group in earlier
    partitions (a table of partitions x groups). The target ranks are then
    joined to the rows whose range covers them. No task holds a whole group.

    Returns keys, n and one column ``_q{i}`` per requested percentile.
    """
    counted = (df.where(F.col(value).isNotNull()).groupBy(*keys, value)
               .agg(F.count(F.lit(1)).alias("_freq")))
    # Written once: a second range partitioning might draw other boundaries.
    ranged = written(counted.repartitionByRange(*keys, value)
                     .withColumn("_pid", F.spark_partition_id()), "ranges")
    in_part = ranged.withColumn("_cum", F.sum("_freq").over(
        Window.partitionBy("_pid", *keys).orderBy(value)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    part_totals = ranged.groupBy("_pid", *keys).agg(F.sum("_freq").alias("_tot"))
    offsets = part_totals.select(
        "_pid", *keys, "_tot",
        F.coalesce(F.sum("_tot").over(Window.partitionBy(*keys).orderBy("_pid")
                                      .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_off"))
    sizes = offsets.groupBy(*keys).agg(F.sum("_tot").alias("n"))
    rows = (in_part.join(offsets.drop("_tot"), ["_pid", *keys])
            .select(*keys, value, (F.col("_off") + F.col("_cum") - F.col("_freq")).alias("_lo_rank"),
                    (F.col("_off") + F.col("_cum") - 1).alias("_hi_rank")))
    targets = sizes.select(*keys, "n", F.posexplode(F.array(*[F.lit(float(q)) for q in qs]))
                           .alias("_qi", "_q"))
    targets = targets.withColumn("_pos", (F.col("n") - 1) * F.col("_q")).select(
        *keys, "n", "_qi", "_pos", F.floor("_pos").alias("_r0"), F.ceil("_pos").alias("_r1"))
    ranks = targets.select(*[F.col(k).alias(f"_t{i}") for i, k in enumerate(keys)], "_qi",
                           F.explode(F.array_distinct(F.array("_r0", "_r1"))).alias("_r"))
    # Rows stream past the few target ranks of their group (the buffered side).
    cond = [F.col(k).eqNullSafe(F.col(f"_t{i}")) for i, k in enumerate(keys)]
    hit = (rows.join(ranks, [*cond, F.col("_lo_rank") <= F.col("_r"), F.col("_hi_rank") >= F.col("_r")])
           .select(*keys, "_qi", "_r", F.col(value).alias("_v")))
    lo = hit.select(*keys, "_qi", F.col("_r").alias("_r0"), F.col("_v").alias("_v0"))
    hi = hit.select(*keys, "_qi", F.col("_r").alias("_r1"), F.col("_v").alias("_v1"))
    interp = (targets.join(lo, [*keys, "_qi", "_r0"]).join(hi, [*keys, "_qi", "_r1"])
              .select(*keys, "n", "_qi",
                      (F.col("_v0") + (F.col("_pos") - F.col("_r0")) * (F.col("_v1") - F.col("_v0")))
                      .alias("_val")))
    wide = interp.groupBy(*keys, "n").pivot("_qi", list(range(len(qs)))).agg(F.first("_val"))
    return wide.select(*keys, "n", *[F.col(str(i)).alias(f"_q{i}") for i in range(len(qs))])


def pay_percentiles_by_role(current: DataFrame, roles: DataFrame) -> DataFrame:
    rp = role_postings(current.where(F.col("pay").isNotNull()), roles, ["job_id", "pay_period", "pay"])
    p = exact_percentiles(rp, ["role", "pay_period"], "pay", [0.1, 0.25, 0.5, 0.75, 0.9])
    return p.select("role", "pay_period", F.col("n").cast("long").alias("n"),
                    F.col("_q0").alias("p10"), F.col("_q1").alias("p25"), F.col("_q2").alias("p50"),
                    F.col("_q3").alias("p75"), F.col("_q4").alias("p90"))


def remote_and_engagement_by_role(current: DataFrame, roles: DataFrame) -> DataFrame:
    rp = role_postings(current, roles, ["job_id", "remote_allowed", "applies", "views"])
    engaged = F.col("applies").isNotNull() & F.col("views").isNotNull() & (F.col("views") > 0)
    agg = rp.groupBy("role").agg(
        F.count(F.lit(1)).alias("num_postings"),
        F.count(F.when(F.col("remote_allowed") == 1, F.lit(1))).alias("n_remote"),
        F.sum(F.when(engaged, F.col("applies"))).alias("total_applies"),
        F.sum(F.when(engaged, F.col("views"))).alias("total_views"))
    return agg.select(
        "role", "num_postings", "n_remote",
        (F.col("n_remote") / F.col("num_postings")).alias("remote_share"),
        "total_applies", "total_views",
        F.try_divide(F.col("total_applies"), F.col("total_views")).alias("applies_per_view"))


def distinct_company_estimate(current: DataFrame, roles: DataFrame, log_registers: int = 14) -> DataFrame:
    """Per role: exact posting count and a sketch's estimate of distinct companies.

    The sketch lists the hashes of its first few hundred values, so small counts
    are exact but for a collision; larger ones are within about 1 %.
    """
    rp = role_postings(current, roles, ["job_id", "company_id"])
    return rp.groupBy("role").agg(
        F.count(F.lit(1)).alias("num_postings"),
        F.hll_sketch_estimate(F.hll_sketch_agg("company_id", log_registers)).cast("double").alias("companies_est"))


def approx_pay_quantiles(current: DataFrame, roles: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per role: pay quartiles and 90th percentile from a mergeable quantile sketch."""
    rp = role_postings(current.where(F.col("pay").isNotNull()), roles, ["job_id", "pay"])
    agg = rp.groupBy("role").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("pay", [0.25, 0.5, 0.75, 0.9], accuracy).alias("_q"))
    return agg.select("role", "n", *[F.col("_q")[i].alias(n) for i, n in
                                     enumerate(["q25", "q50", "q75", "q90"])])


def role_pay_by_period(current: DataFrame, roles: DataFrame) -> DataFrame:
    """Per role and pay period: count, mean, exact median, lowest and highest pay.

    Hourly and yearly figures are never mixed in one statistic.
    """
    rp = role_postings(current.where(F.col("pay").isNotNull()), roles, ["job_id", "pay_period", "pay"])
    stats = rp.groupBy("role", "pay_period").agg(
        F.count(F.lit(1)).alias("n"), F.avg("pay").alias("mean_pay"),
        F.min("pay").alias("lowest_pay"), F.max("pay").alias("highest_pay"))
    med = exact_percentiles(rp, ["role", "pay_period"], "pay", [0.5]).drop("n")
    return (stats.join(med, ["role", "pay_period"])
            .select("role", "pay_period", "n", "mean_pay", F.col("_q0").alias("median_pay"),
                    "lowest_pay", "highest_pay"))


PERIODS_A_YEAR = {"YEARLY": 1, "MONTHLY": 12, "BIWEEKLY": 26, "WEEKLY": 52, "HOURLY": 52 * 40}
MISLABELLED_HOURLY = 10_000  # hourly pay from here on is a yearly figure under the wrong label


def annual_pay(pay: Column, period: Column) -> Column:
    """Pay brought to a year by its period, ignoring case; null for any other period."""
    period = F.upper(period)
    rate = F.create_map(*[F.lit(x) for pair in PERIODS_A_YEAR.items() for x in pair])[period]
    return F.when((period == "HOURLY") & (pay >= MISLABELLED_HOURLY), pay).otherwise(pay * rate)


def role_pay_annualized(current: DataFrame, roles: DataFrame) -> DataFrame:
    """Per role (all of them): mean, exact median, lowest and highest yearly pay.

    ``n_no_period`` counts postings whose pay cannot be brought to a year; they enter no other column.
    """
    paid = current.where(F.col("pay").isNotNull()).withColumn("annual", annual_pay(F.col("pay"), F.col("pay_period")))
    rp = role_postings(paid, roles, ["job_id", "annual"])
    stats = rp.groupBy("role").agg(
        F.count("annual").alias("n_annualized"), F.count_if(F.col("annual").isNull()).alias("n_no_period"),
        F.avg("annual").alias("mean_pay"), F.min("annual").alias("lowest_pay"), F.max("annual").alias("highest_pay"))
    median = exact_percentiles(rp, ["role"], "annual", [0.5]).select("role", F.col("_q0").alias("median_pay"))
    return (_role_frame(roles).join(stats, "role", "left").join(median, "role", "left")
            .select("role", *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in ("n_annualized", "n_no_period")],
                    "mean_pay", "median_pay", "lowest_pay", "highest_pay"))


def role_comparison(current: DataFrame, roles: DataFrame, catalog: DataFrame) -> DataFrame:
    """Pairs of roles that share a required skill: shared and differing skills, postings and median yearly pay.

    The current postings are written once without what this report does not need. Pairs come
    from at most ten skills per role.
    """
    current = written(current.select("job_id", "title", "description", "pay", "pay_period"), "compared-postings")
    demand = written(role_skill_demand(current, roles, catalog).select("role", "rank", "skill"), "compared-skills")
    postings = role_postings(current, roles, ["job_id"]).groupBy("role").agg(F.count(F.lit(1)).alias("postings"))
    facts = (demand.groupBy("role").agg(F.sort_array(F.collect_list(F.struct("rank", "skill"))).alias("ranked"))
             .select("role", F.col("ranked.skill").alias("skills"))
             .join(postings, "role").join(role_pay_annualized(current, roles).select("role", F.col("median_pay").alias("pay")), "role"))
    facts = written(facts, "compared-roles")
    a, b = (facts.select(*[F.col(c).alias(f"{c}_{side}") for c in facts.columns]) for side in "ab")
    pairs = (demand.select(F.col("role").alias("role_a"), "skill").join(demand.select(F.col("role").alias("role_b"), "skill"), "skill")
             .where("role_a < role_b").select("role_a", "role_b").distinct())
    shared = F.array_intersect("skills_a", "skills_b")
    return pairs.join(a, "role_a").join(b, "role_b").select(
        "role_a", "role_b", shared.alias("shared"), F.array_except("skills_a", "skills_b").alias("only_a"),
        F.array_except("skills_b", "skills_a").alias("only_b"), (F.size(shared) / F.size(F.array_union("skills_a", "skills_b"))).alias("overlap"),
        "postings_a", "postings_b", "pay_a", "pay_b")
