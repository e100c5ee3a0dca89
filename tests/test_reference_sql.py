"""Spark jobs against their DuckDB reference SQL on the same Parquet tables."""

import math

import duckdb
import pytest

from skillscope.operators.analysis_sql import REFERENCE_SQL as ANALYSIS_SQL
from skillscope.operators.gap_sql import REFERENCE_SQL as GAP_SQL
from skillscope.operators.market_sql import REFERENCE_SQL as MARKET_SQL
from skillscope.plans import analysis_jobs, gap_jobs, market_jobs, prepare_jobs

REFERENCE_SQL = {**MARKET_SQL, **GAP_SQL, **ANALYSIS_SQL}

JOBS = {
    "current_postings": market_jobs.current_postings,
    "validate_postings": market_jobs.validate_postings,
    "role_pay_annualized": market_jobs.role_pay_annualized,
    "role_comparison": market_jobs.role_comparison,
    "compare_pay_parsers": market_jobs.compare_pay_parsers,
    "duplicate_row_count": prepare_jobs.duplicate_row_count,
    "dataset_overview": prepare_jobs.dataset_overview,
    "distinct_titles": prepare_jobs.distinct_titles,
    "match_roles": market_jobs.match_roles,
    "role_summary": market_jobs.role_summary,
    "salary_stats": market_jobs.salary_stats,
    "work_type_distribution": market_jobs.work_type_distribution,
    "level_distribution": market_jobs.level_distribution,
    "top_domains": market_jobs.top_domains,
    "top_companies": market_jobs.top_companies,
    "sample_postings": market_jobs.sample_postings,
    "pay_by_role_and_level": market_jobs.pay_by_role_and_level,
    "pay_percentiles_by_role": market_jobs.pay_percentiles_by_role,
    "remote_and_engagement_by_role": market_jobs.remote_and_engagement_by_role,
    "tag_skills_boundary": market_jobs.tag_skills_boundary,
    "role_skill_demand": market_jobs.role_skill_demand,
    "role_pay_by_period": market_jobs.role_pay_by_period,
    "parse_candidate_skills": gap_jobs.parse_candidate_skills,
    "canonicalize_skills": gap_jobs.canonicalize_skills,
    "skill_gap": gap_jobs.skill_gap,
    "match_score": gap_jobs.match_score,
    "readiness_score": gap_jobs.readiness_score,
    "skill_demand_by_domain": analysis_jobs.skill_demand_by_domain,
    "skill_demand_by_month": analysis_jobs.skill_demand_by_month,
    "skill_cooccurrence": analysis_jobs.skill_cooccurrence,
    "pay_by_skill": analysis_jobs.pay_by_skill,
    "approx_frequent_skills": analysis_jobs.approx_frequent_skills,
    "duplicate_descriptions": analysis_jobs.duplicate_descriptions,
    "role_demand_all_titles": market_jobs.role_demand_all_titles,
    "classify_skill_area": market_jobs.classify_skill_area,
    "profile_numeric": prepare_jobs.profile_numeric,
    "most_missing_skills_by_role": gap_jobs.most_missing_skills_by_role,
    "readiness_distribution_by_role": gap_jobs.readiness_distribution_by_role,
    "unknown_candidate_skills": gap_jobs.unknown_candidate_skills,
    "skill_supply_demand": gap_jobs.skill_supply_demand,
    "candidate_role_fit": gap_jobs.candidate_role_fit,
    "best_roles_for_candidate": gap_jobs.best_roles_for_candidate,
    "group_missing_by_area": gap_jobs.group_missing_by_area,
    "market_report_by_role": market_jobs.market_report_by_role,
    "missing_value_report": prepare_jobs.missing_value_report,
}


def _norm(v):
    if isinstance(v, list):
        return tuple(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def duck(request, data_root):
    d = f"{data_root}/{request.param}"
    con = duckdb.connect()
    for name in ["job_postings", "target_roles", "skill_catalog", "candidates", "skill_aliases"]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{d}/{name}.parquet')")
    return d, con


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, duck, name):
    d, con = duck
    got = JOBS[name](spark, d)
    cols = got.columns
    want = con.sql(REFERENCE_SQL[name]).fetchall()
    want_cols = con.sql(REFERENCE_SQL[name]).columns
    assert want_cols == cols
    a = sorted((tuple(_norm(x) for x in r) for r in got.collect()), key=_key)
    b = sorted((tuple(_norm(x) for x in r) for r in want), key=_key)
    assert len(a) == len(b) and len(a) > 0
    assert a == b
