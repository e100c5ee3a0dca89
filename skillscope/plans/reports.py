"""Whole-view reports that write their detail tables and return a summary.

``market_report`` answers the market view for every target role in one run;
``candidate_report`` answers the gap view for every candidate. Detail tables
are written as Parquet under a new output folder (one sub-folder per table); the returned DataFrame is the per-role or
per-candidate summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillscope.operators import gap, market
from skillscope.session import written


def _write(df: DataFrame, out_dir: str, name: str) -> str:
    path = f"{out_dir.rstrip('/')}/{name}"
    df.write.parquet(path)
    return path


def market_report(current: DataFrame, roles: DataFrame, catalog: DataFrame, out_dir: str) -> DataFrame:
    """Write the distribution, domain, company, skill and sample tables; return the summary.

    The current postings are written once, so every table reads only its own columns of them.
    """
    spark = current.sparkSession
    current = written(current, "current-postings")
    demand = market.role_skill_demand(current, roles, catalog)
    tables = {
        "work_type_distribution": market.work_type_distribution(current, roles),
        "level_distribution": market.level_distribution(current, roles),
        "top_domains": market.top_domains(current, roles),
        "top_companies": market.top_companies(current, roles),
        "role_skill_demand": demand,
        "sample_postings": market.sample_postings(current, roles),
    }
    for name, df in tables.items():
        _write(df, out_dir, name)
    written_demand = spark.read.parquet(f"{out_dir.rstrip('/')}/role_skill_demand")
    skills = written_demand.groupBy("role").agg(
        F.count(F.lit(1)).cast("int").alias("n_required_skills"),
        F.min_by("skill", "rank").alias("top_skill"))
    summary = market.role_summary(current, roles)
    pay = market.salary_stats(current, roles).select("role", "highest_pay", "lowest_pay")
    return (summary.join(pay, "role", "left").join(skills, "role", "left")
            .select("role", "num_postings", "avg_pay", "highest_pay", "lowest_pay",
                    "common_work_type", "common_level", "common_location",
                    F.coalesce("n_required_skills", F.lit(0)).cast("int").alias("n_required_skills"),
                    "top_skill"))


def candidate_report(inputs: gap.GapInputs, out_dir: str) -> DataFrame:
    """Write the gap, roadmap and area tables; return one report row per candidate."""
    _write(gap.skill_gap(inputs), out_dir, "skill_gap")
    _write(gap.learning_roadmap(inputs), out_dir, "learning_roadmap")
    _write(gap.group_missing_by_area(inputs), out_dir, "group_missing_by_area")
    return gap.gap_report(inputs)
