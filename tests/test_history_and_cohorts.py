"""Posting versions, yearly pay, cohort gaps, flagged rows and late alerts on small made-up rows."""

from datetime import datetime, timedelta

import duckdb
import pytest
from pyspark.sql import functions as F

from skillscope.operators import market, postings
from skillscope.operators.roles import clean_roles
from skillscope.plans import gap_jobs, market_jobs
from skillscope.sources.tables import POSTING_COLUMNS, POSTINGS_DDL, Tables
from skillscope.streaming import feed_jobs

START = datetime(2026, 3, 1)


def feed(spark, *rows):
    """Raw postings from (day of scrape, values by column)."""
    full = [{"job_id": 1, "title": "Analyst", "listed_at": START, "scraped_at": START + timedelta(days=day), **values} for day, values in rows]
    return spark.createDataFrame([tuple(r.get(c) for c in POSTING_COLUMNS) for r in full], POSTINGS_DDL)


def test_versions_follow_changes_and_ignore_counters(spark):
    rows = feed(spark, (0, {"compensation": "$10"}), (1, {"compensation": "$10", "views": 9.0}), (2, {"compensation": "$12"}),
                (2, {"compensation": "$12"}), (3, {"compensation": "$10"}), (3, {"compensation": "$10", "title": "Zookeeper"}))
    got = postings.posting_history(rows).orderBy("version").collect()
    assert [(r.version, r.pay, r.n_scrapes, r.valid_from.day, r.valid_to and r.valid_to.day, r.title) for r in got] == [
        (1, 10.0, 2, 1, 3, "Analyst"), (2, 12.0, 1, 3, 4, "Analyst"), (3, 10.0, 1, 4, None, "Analyst")]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_open_versions_are_the_current_postings(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    history = market_jobs.posting_history(spark, d).persist()
    shared = [c for c in market_jobs.current_postings(spark, d).columns if c in history.columns]
    current = market_jobs.current_postings(spark, d).select(shared)
    now = history.where("valid_to is null").select(shared)
    assert now.exceptAll(current).count() == 0 == current.exceptAll(now).count()
    scrapes = Tables(spark, d).job_postings.select("job_id", "scraped_at").distinct().count()
    assert history.agg(F.sum("n_scrapes")).first()[0] == scrapes


def test_yearly_pay(spark):
    rows = [(1, "Clerk", 20.0, "hourly"), (2, "Clerk", 50_000.0, "HOURLY"), (3, "Clerk", 4000.0, "MONTHLY"), (4, "Clerk", 9.0, "Not Specified"), (5, "Clerk", None, "YEARLY")]
    current = spark.createDataFrame(rows, "job_id long, title string, pay double, pay_period string")
    roles = clean_roles(spark.createDataFrame([("clerk",), ("Pilot",)], "role string"))
    got = {r.role: tuple(r)[1:] for r in market.role_pay_annualized(current, roles).collect()}
    assert got == {"clerk": (3, 1, 46_533.333333333336, 48_000.0, 41_600.0, 50_000.0), "Pilot": (0, 0, None, None, None, None)}


def test_flagged_and_clean_rows_are_kept_apart(spark, tmp_path):
    rows = feed(spark, (0, {"description": "Text"}), (1, {"compensation": "negotiable", "title": " "}))
    flags = postings.validate_postings(rows, str(tmp_path / "judged"))
    assert sorted(r.reason for r in flags.collect()) == ["bad_pay", "no_description", "no_title"]
    kept = spark.read.parquet(str(tmp_path / "judged"))
    assert [(r.flagged == "true", r.scraped_at.day, r.description) for r in kept.orderBy("scraped_at").collect()] == [(False, 1, "Text"), (True, 2, None)]


def test_cohort_gaps_agree_with_the_other_reports(spark, data_root):
    d = f"{data_root}/sf0.01"
    rows = gap_jobs.candidate_cohort_gaps(spark, d).toPandas()
    levels = gap_jobs.readiness_distribution_by_role(spark, d).toPandas()
    missing = gap_jobs.most_missing_skills_by_role(spark, d).toPandas()
    got = duckdb.sql("select count(*), count(*) filter (r.n_candidates <> l.n_candidates) from rows r join levels l using (role, level)").fetchall()[0]
    assert got == (len(rows), 0) and len(rows)
    assert duckdb.sql("""select count(*) from (select role, skill, sum(n_missing)::bigint n from rows group by all) a
                         full join missing m using (role, skill) where a.n is distinct from m.n_missing""").fetchall()[0] == (0,)
    wrong = duckdb.sql("""select count(*) from (select cohort_rank, dense_rank() over (order by n_candidates desc, role, level) as want from rows)
                          where cohort_rank <> want""").fetchall()[0]
    assert wrong == (0,)


def test_an_older_scrape_corrects_an_alert(spark, tmp_path):
    roles = spark.createDataFrame([("analyst",)], "role string")
    for day in (5, 2, 7):
        feed(spark, (day, {})).write.mode("append").parquet(str(tmp_path / "feed"))
        feed_jobs.stream_role_alerts(spark, str(tmp_path / "feed"), str(tmp_path / "out"), str(tmp_path / "checkpoint"), roles)
    sent = feed_jobs.all_batches(spark, str(tmp_path / "out")).orderBy("first_scraped_at").collect()
    assert [(r.first_scraped_at.day, r.correction) for r in sent] == [(3, True), (6, False)]
    assert [r.first_scraped_at.day for r in feed_jobs.first_alerts(spark, str(tmp_path / "out")).collect()] == [3]


def test_small_company_counts_are_exact(spark):
    current = spark.range(99).select(F.col("id").alias("job_id"), F.lit("Clerk").alias("title"), (F.col("id") * 7919).alias("company_id"))
    roles = clean_roles(spark.createDataFrame([("clerk",)], "role string"))
    assert tuple(market.distinct_company_estimate(current.repartition(8), roles).first()) == ("clerk", 99, 99.0)
