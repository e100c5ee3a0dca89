"""Corpus analyses, duplicates and skill graphs over one input folder,
each a function of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillscope.operators import analysis, bundles, duplicates, gap, graph, learning, new_terms, pay_premium, search
from skillscope.operators.postings import current_postings
from skillscope.operators.roles import clean_roles
from skillscope.sources.tables import Tables


def _current(spark: SparkSession, data_dir: str):
    t = Tables(spark, data_dir)
    return t, current_postings(t.job_postings)


def skill_demand_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    t, cur = _current(spark, data_dir)
    return analysis.skill_demand_by_domain(cur, t.skill_catalog)


def skill_demand_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    t, cur = _current(spark, data_dir)
    return analysis.skill_demand_by_month(cur, t.skill_catalog)


def skill_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    t, cur = _current(spark, data_dir)
    return analysis.skill_cooccurrence(cur, t.skill_catalog)


def pay_by_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    t, cur = _current(spark, data_dir)
    return analysis.pay_by_skill(cur, t.skill_catalog)


def approx_frequent_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    t, cur = _current(spark, data_dir)
    return analysis.frequent_skills(cur, t.skill_catalog)


def duplicate_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicates.duplicate_descriptions(_current(spark, data_dir)[1])


def near_duplicate_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicates.near_duplicate_postings(_current(spark, data_dir)[1])


def skill_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    t, cur = _current(spark, data_dir)
    return graph.skill_clusters(cur, t.skill_catalog)


def skill_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    t, cur = _current(spark, data_dir)
    return graph.skill_rank(cur, t.skill_catalog)


def predict_missing_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    t, cur = _current(spark, data_dir)
    return learning.predict_missing_pay(cur, t.skill_catalog)


def infer_missing_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.infer_missing_level(_current(spark, data_dir)[1])


def posting_skill_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    t, cur = _current(spark, data_dir)
    return learning.posting_skill_clusters(cur, t.skill_catalog)


def recommend_skills_for_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    t, cur = _current(spark, data_dir)
    inputs = gap.GapInputs(t.candidates, cur, t.skill_catalog, t.skill_aliases)
    return learning.recommend_skills(inputs)


def skill_demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    t, cur = _current(spark, data_dir)
    return analysis.skill_demand_trend(cur, t.skill_catalog)


def skill_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    t, cur = _current(spark, data_dir)
    return analysis.skill_demand_forecast(cur, t.skill_catalog)


def role_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    t, cur = _current(spark, data_dir)
    return duplicates.role_openings(cur, clean_roles(t.target_roles))


def search_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings for each role text that candidates typed."""
    t, cur = _current(spark, data_dir)
    return search.search_postings(cur, t.candidates.select(F.col("role").alias("search")))


def new_skill_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    t, cur = _current(spark, data_dir)
    return new_terms.new_skill_terms(cur, t.skill_catalog, t.skill_aliases)


def skill_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    t, cur = _current(spark, data_dir)
    return bundles.skill_bundles(cur, t.skill_catalog)


def skill_pay_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    t, cur = _current(spark, data_dir)
    return pay_premium.skill_pay_premium(cur, t.skill_catalog)
