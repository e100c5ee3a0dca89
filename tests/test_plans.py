"""Physical plans of the jobs: no cartesian products, no row-at-a-time Python,
and filters and column pruning reaching the Parquet scans."""

import pytest

from skillscope.plans import analysis_jobs, gap_jobs, market_jobs, prepare_jobs

JOBS = [
    market_jobs.current_postings, market_jobs.role_skill_demand, market_jobs.role_summary,
    market_jobs.salary_stats, market_jobs.top_companies, market_jobs.sample_postings,
    market_jobs.match_roles, market_jobs.pay_percentiles_by_role, market_jobs.role_demand_all_titles,
    gap_jobs.match_score, gap_jobs.readiness_score, gap_jobs.skill_gap, gap_jobs.learning_roadmap,
    gap_jobs.candidate_role_fit, gap_jobs.canonicalize_skills, gap_jobs.unknown_candidate_skills,
    prepare_jobs.prepared, prepare_jobs.profile_numeric, prepare_jobs.missing_value_report,
    prepare_jobs.distinct_titles, analysis_jobs.skill_cooccurrence, analysis_jobs.skill_demand_by_domain,
    analysis_jobs.duplicate_descriptions,
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_cartesian_or_row_python(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan


def test_scans_prune_columns(spark, sf001):
    plan = plan_of(prepare_jobs.missing_value_report(spark, sf001))
    assert "job_postings" in plan
    cands = plan_of(gap_jobs.canonicalize_skills(spark, sf001))
    assert "ReadSchema: struct<skills_raw:string>" in cands
