"""Stored candidate plans, renewed batch by batch, with a notice of what changed for whom."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillscope.operators import gap
from skillscope.operators.market import title_skill_counts
from skillscope.session import written
from skillscope.sources.current_store import CurrentStore
from skillscope.sources.versions import commit, newest, next_version, version_path


class CandidatePlans:
    """A folder with the current postings and, derived from them, each candidate's requirements, report and roadmap.

    The derived tables (``required_skills``, ``candidate_gap_report``, ``learning_roadmap`` and the ``changes`` of the batch) are written together as one
    version, which counts only once all are complete. A refresh that stops halfway is simply run again: merging a
    batch twice changes nothing, and changes are always counted from the last complete version.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.store = CurrentStore(spark, f"{folder.rstrip('/')}/current_postings")
        self.plans = f"{folder.rstrip('/')}/plans"

    def table(self, name: str) -> DataFrame:
        """A derived table as of the last complete refresh."""
        return self.spark.read.parquet(f"{newest(self.spark, self.plans)}/{name}")

    def refresh(self, batch: DataFrame, candidates: DataFrame, catalog: DataFrame, aliases: DataFrame) -> DataFrame:
        """Take in scraped rows, renew all tables, and return the candidates whose required skills or score changed.

        Whoever was in no earlier version counts as having had no required skills.
        """
        before = newest(self.spark, self.plans)
        self.store.merge(batch, whole=True)
        current = self.store.current()
        counts = written(title_skill_counts(current, catalog), "title-skills")
        inputs = gap.GapInputs(candidates, current, catalog, aliases, title_counts=counts)
        version = next_version(self.spark, self.plans)
        after = version_path(self.plans, version)
        inputs.demand().select("role_key", "rank", "skill", "n_postings", "priority").write.parquet(f"{after}/required_skills")
        gap.gap_report(inputs).write.parquet(f"{after}/candidate_gap_report")
        gap.learning_roadmap(inputs).write.parquet(f"{after}/learning_roadmap")
        self._changes(before, after).write.parquet(f"{after}/changes")
        commit(self.spark, after)
        return self.table("changes")

    def _states(self, version: str) -> DataFrame:
        """candidate_id, role, score, level and required skills in rank order, of one version."""
        required = self.spark.read.parquet(f"{version}/required_skills").groupBy("role_key").agg(
            gap.sorted_skills(F.collect_list(F.struct("rank", "skill"))).alias("required"))
        report = self.spark.read.parquet(f"{version}/candidate_gap_report").select(
            "candidate_id", "role", F.lower("role").alias("role_key"), F.col("readiness_score").alias("score"), F.col("readiness_level").alias("level"))
        return report.join(required, "role_key", "left").select("candidate_id", "role", "score", "level", F.coalesce("required", gap.empty()).alias("required"))

    def _changes(self, before: str | None, after: str) -> DataFrame:
        new = self._states(after)
        old = self._states(before) if before else new.limit(0)
        old = old.select("candidate_id", *[F.col(c).alias(f"old_{c}") for c in ("score", "level", "required")])
        no_score = F.lit(0)
        old_score = F.coalesce("old_score", no_score)
        old_required = F.coalesce("old_required", gap.empty())
        rows = new.join(old, "candidate_id", "left").select(
            "candidate_id", "role", old_score.alias("score_before"), F.col("score").alias("score_after"),
            F.coalesce("old_level", gap.readiness_level(no_score)).alias("level_before"), F.col("level").alias("level_after"),
            F.array_except("required", old_required).alias("added"), F.array_except(old_required, "required").alias("dropped"))
        return rows.where((F.col("score_before") != F.col("score_after")) | (F.size("added") > 0) | (F.size("dropped") > 0))
