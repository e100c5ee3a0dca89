"""Watching the feed: days that differ from the days before, and pay that differs from its role's."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skillscope.functions.vocab import bounded_broadcast
from skillscope.operators.market import annual_pay, exact_percentiles, pay_stats
from skillscope.operators.postings import bad_pay
from skillscope.operators.roles import role_postings
from skillscope.session import written
from skillscope.sources.tables import POSTING_COLUMNS

HISTORY_DAYS = 7
SHARE_TOLERANCE = 0.1


def daily_feed_audit(feed: DataFrame) -> DataFrame:
    """Measures of each day's scraped rows beside their median over the seven days with rows before it.

    Measures are the number of rows, the days since the last rows, the share of unreadable pay and the share of nulls per
    column. Counts raise an alarm below half or above twice the expected value, shares when they are off by more than a tenth. The
    first seven days have no expected value and no alarm.
    """
    checked = [c for c in POSTING_COLUMNS if c not in ("job_id", "listed_at", "scraped_at")]
    n = F.count(F.lit(1))
    shares = {"bad_pay": bad_pay(), **{f"null_{c}": F.col(c).isNull() for c in checked}}
    daily = feed.groupBy(F.to_date("scraped_at").alias("day")).agg(
        n.cast("double").alias("rows"), *[(F.count_if(hit) / n).alias(name) for name, hit in shares.items()])
    # From here on there is one row per calendar day.
    gap = F.coalesce(F.datediff("day", F.lag("day").over(Window.orderBy("day"))), F.lit(1))
    daily = daily.withColumn("gap", gap.cast("double"))
    measures = daily.select("day", F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in ("rows", "gap", *shares)])).alias("_m")).select("day", "_m.*")
    before = Window.partitionBy("measure").orderBy("day").rowsBetween(-HISTORY_DAYS, -1)
    earlier = F.array_sort(F.collect_list("value").over(before))
    judged = measures.withColumn("expected", F.when(F.size(earlier) == HISTORY_DAYS, F.get(earlier, F.lit(HISTORY_DAYS // 2))))
    value, expected = F.col("value"), F.col("expected")
    alarm = F.when(F.col("measure").isin("rows", "gap"), (value < expected / 2) | (value > expected * 2)).otherwise(
        F.round(F.abs(value - expected), 9) > SHARE_TOLERANCE)
    return judged.withColumn("alarm", F.coalesce(alarm, F.lit(False)))


def suspect_pay(current: DataFrame, roles: DataFrame, stats_path: str) -> DataFrame:
    """Postings whose yearly pay lies over 1.5 quartile ranges outside the quartiles of their role.

    A posting is judged in each of its roles. Pay figures per role without its suspect postings are written to the new
    folder ``stats_path``; pay that cannot be brought to a year stays in them.
    """
    paid = current.where(F.col("pay").isNotNull()).withColumn("annual_pay", annual_pay(F.col("pay"), F.col("pay_period")))
    rows = written(role_postings(paid, roles, ["job_id", "pay", "pay_period", "annual_pay"]), "role-pay")
    reach = 1.5 * (F.col("_q1") - F.col("_q0"))
    usual = exact_percentiles(rows, ["role"], "annual_pay", [0.25, 0.75]).select(
        "role", (F.col("_q0") - reach).alias("usual_low"), (F.col("_q1") + reach).alias("usual_high"))
    outside = (F.col("annual_pay") < F.col("usual_low")) | (F.col("annual_pay") > F.col("usual_high"))
    judged = rows.join(bounded_broadcast(written(usual, "usual-pay")), "role", "left").withColumn("_suspect", F.coalesce(outside, F.lit(False)))
    pay_stats(judged.where(~F.col("_suspect")), roles).write.parquet(stats_path)
    return judged.where("_suspect").select("role", "job_id", "pay", "pay_period", "annual_pay", "usual_low", "usual_high")
