"""Candidate gap jobs over one input folder, each a function of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skillscope.operators import gap, skills
from skillscope.operators.analysis import skill_posting_counts
from skillscope.operators.postings import current_postings
from skillscope.plans import reports
from skillscope.session import work_path
from skillscope.sources.tables import Tables


def gap_inputs(spark: SparkSession, data_dir: str) -> gap.GapInputs:
    t = Tables(spark, data_dir)
    return gap.GapInputs(t.candidates, current_postings(t.job_postings), t.skill_catalog,
                         t.skill_aliases)


def report_inputs(spark: SparkSession, data_dir: str) -> gap.GapInputs:
    """The same, with the titles read by themselves to see which roles have postings."""
    inputs = gap_inputs(spark, data_dir)
    inputs.titles = current_postings(Tables(spark, data_dir).job_postings, ["title"])
    return inputs


def parse_candidate_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    return skills.parse_candidate_skills(Tables(spark, data_dir).candidates)


def canonicalize_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return skills.canonicalize_skills(t.candidates, t.skill_aliases, t.skill_catalog)


def skill_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return gap.skill_gap(gap_inputs(spark, data_dir))


def match_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return gap.match_score(gap_inputs(spark, data_dir))


def readiness_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return gap.readiness_score(gap_inputs(spark, data_dir))


def group_missing_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return gap.group_missing_by_area(gap_inputs(spark, data_dir))


def learning_roadmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return gap.learning_roadmap(gap_inputs(spark, data_dir))


def recommendation_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return gap.recommendation_text(gap_inputs(spark, data_dir))


def coaching_briefings(spark: SparkSession, data_dir: str) -> DataFrame:
    return gap.coaching_briefings(report_inputs(spark, data_dir))


def candidate_role_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return gap.role_fit(gap_inputs(spark, data_dir), Tables(spark, data_dir).target_roles)


def best_roles_for_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    return gap.best_roles(gap_inputs(spark, data_dir), Tables(spark, data_dir).target_roles)


def most_missing_skills_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    return gap.most_missing_skills_by_role(gap_inputs(spark, data_dir))


def readiness_distribution_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    return gap.readiness_distribution_by_role(gap_inputs(spark, data_dir))


def unknown_candidate_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return gap.unknown_candidate_skills(t.candidates, t.skill_aliases, t.skill_catalog)


def candidate_posting_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return gap.posting_matches(gap_inputs(spark, data_dir))


def skill_supply_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = gap_inputs(spark, data_dir)
    return gap.skill_supply_demand(inputs, skill_posting_counts(inputs.current, inputs.catalog))


def candidate_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gap view for every candidate; detail tables go to a new work folder."""
    return reports.candidate_report(report_inputs(spark, data_dir), work_path(spark, "gap-report"))


def next_skill_to_learn(spark: SparkSession, data_dir: str) -> DataFrame:
    return gap.next_skill_to_learn(gap_inputs(spark, data_dir))


def candidate_cohort_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return gap.candidate_cohort_gaps(gap_inputs(spark, data_dir))
