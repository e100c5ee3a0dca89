"""Market and posting jobs over one input folder, each a function of (spark, data_dir).

These read the raw feed and vocabularies from ``data_dir``, derive the current
postings, and run one operator from ``skillscope.operators``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillscope.operators import audit, market, postings, roles, skills
from skillscope.operators.gap import with_area
from skillscope.plans import reports
from skillscope.session import work_path
from skillscope.sources.tables import Tables


def _inputs(spark: SparkSession, data_dir: str, *columns: str):
    """The tables, and the current postings with all columns or only those named."""
    t = Tables(spark, data_dir)
    current = postings.current_postings(t.job_postings, list(columns) or None)
    return t, current


def _target_roles(t: Tables) -> DataFrame:
    return roles.clean_roles(t.target_roles)


def current_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _inputs(spark, data_dir)[1]


def validate_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag counts; the flagged and the clean rows go to a new work folder."""
    return postings.validate_postings(Tables(spark, data_dir).job_postings, work_path(spark, "validated-postings"))


def compare_pay_parsers(spark: SparkSession, data_dir: str) -> DataFrame:
    return postings.compare_pay_parsers(Tables(spark, data_dir).job_postings)


def tag_skills_boundary(spark: SparkSession, data_dir: str) -> DataFrame:
    t, current = _inputs(spark, data_dir)
    return skills.tag_skills_boundary(current, t.skill_catalog)


def match_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    t, current = _inputs(spark, data_dir, "job_id", "title")
    return roles.match_roles(current, t.target_roles)


def filter_by_title(spark: SparkSession, data_dir: str, search: str = "Data Analyst") -> DataFrame:
    return roles.filter_by_title(_inputs(spark, data_dir)[1], search)


def role_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t, current = _inputs(spark, data_dir, "job_id", "title", "pay", "work_type", "level", "job_location")
    return market.role_summary(current, _target_roles(t))


def salary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    t, current = _inputs(spark, data_dir, "job_id", "title", "pay")
    return market.salary_stats(current, _target_roles(t))


def work_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    t, current = _inputs(spark, data_dir, "job_id", "title", "work_type")
    return market.work_type_distribution(current, _target_roles(t))


def level_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    t, current = _inputs(spark, data_dir, "job_id", "title", "level")
    return market.level_distribution(current, _target_roles(t))


def top_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    t, current = _inputs(spark, data_dir, "job_id", "title", "job_domain")
    return market.top_domains(current, _target_roles(t))


def top_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    t, current = _inputs(spark, data_dir, "job_id", "title", "company_id")
    return market.top_companies(current, _target_roles(t))


def role_skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    t, current = _inputs(spark, data_dir)
    return market.role_skill_demand(current, _target_roles(t), t.skill_catalog)


def classify_skill_area(spark: SparkSession, data_dir: str) -> DataFrame:
    demand = role_skill_demand(spark, data_dir)
    return with_area(demand.select("role", "skill"), Tables(spark, data_dir).skill_catalog) \
        .select("role", "skill", "area", "area_order")


def sample_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    t, current = _inputs(spark, data_dir, "job_id", "title", "work_type", "level", "job_location", "pay", "pay_period")
    return market.sample_postings(current, _target_roles(t))


def pay_by_role_and_level(spark: SparkSession, data_dir: str) -> DataFrame:
    t, current = _inputs(spark, data_dir, "job_id", "title", "level", "pay")
    return market.pay_by_role_and_level(current, _target_roles(t))


def pay_percentiles_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    t, current = _inputs(spark, data_dir, "job_id", "title", "pay", "pay_period")
    return market.pay_percentiles_by_role(current, _target_roles(t))


def remote_and_engagement_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    t, current = _inputs(spark, data_dir)
    return market.remote_and_engagement_by_role(current, _target_roles(t))


def approx_distinct_companies_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    t, current = _inputs(spark, data_dir, "job_id", "title", "company_id")
    return market.distinct_company_estimate(current, _target_roles(t))


def approx_pay_quantiles_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    t, current = _inputs(spark, data_dir, "job_id", "title", "pay")
    return market.approx_pay_quantiles(current, _target_roles(t))


def role_demand_all_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Required skills for every distinct non-blank title taken as a role."""
    t, current = _inputs(spark, data_dir)
    title_roles = roles.clean_roles(current.select("title").where(F.col("title") != ""), "title")
    return market.skill_demand(current, title_roles, t.skill_catalog)


def market_report_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """The market view for every target role; detail tables go to a new work folder."""
    t, current = _inputs(spark, data_dir)
    return reports.market_report(current, _target_roles(t), t.skill_catalog,
                                 work_path(spark, "market-report"))


def role_pay_annualized(spark: SparkSession, data_dir: str) -> DataFrame:
    t, current = _inputs(spark, data_dir)
    return market.role_pay_annualized(current, _target_roles(t))


def role_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    t, current = _inputs(spark, data_dir)
    return market.role_comparison(current, _target_roles(t), t.skill_catalog)


def posting_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return postings.posting_history(Tables(spark, data_dir).job_postings)


def role_pay_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    t, current = _inputs(spark, data_dir)
    return market.role_pay_by_period(current, _target_roles(t))


def daily_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.daily_feed_audit(Tables(spark, data_dir).job_postings)


def suspect_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suspect pay per role; pay figures without it go to a new work folder."""
    t, current = _inputs(spark, data_dir, "job_id", "title", "pay", "pay_period")
    return audit.suspect_pay(current, _target_roles(t), work_path(spark, "usual-salary-stats"))
