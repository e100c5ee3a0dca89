"""Gap view per candidate: held and missing required skills, scores, plans, advice.

A candidate's role is free text; its required skills are the skill demand
computed for that text as a role (see ``market.skill_demand``). Demand is
computed once per distinct lower-case role, never per candidate, and joined to
candidates on that key. A candidate holds a required skill when the
lower-cased canonical names agree (``skills.candidate_skill_keys``).

Joins on the role key may be skewed (many candidates want the same role);
the demand side is small per key, and adaptive execution splits a hot
candidate partition. Every per-candidate array holds at most ``top_n`` skills.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skillscope.functions.ranking import global_row_number, top_k
from skillscope.functions.text import strip
from skillscope.functions.vocab import bounded_broadcast, catalog_skills, collect_vocabulary, first_rows, literal_map, lookup
from skillscope.operators.coverage import best_covered
from skillscope.operators.market import demand_from_counts, role_summary, skill_demand
from skillscope.operators.roles import clean_roles, join_roles
from skillscope.operators.skills import canonical_lookup, candidate_skill_keys, catalog_keys, \
    parse_candidate_skills, resume_skills, tag_postings
from skillscope.session import ensure_checkpoint_dir, written

AREAS = ["Frontend", "Backend", "Database", "Cloud", "Tools", "Soft Skills"]
DEFAULT_AREA = "Tools"
ROLE_BLOCK = 1000
WEIGHTS = {"High": 3, "Medium": 2, "Low": 1}


def empty() -> Column:
    return F.array().cast("array<string>")


def readiness_level(score: Column) -> Column:
    return (F.when(score >= 85, F.lit("Job Ready"))
            .when(score >= 65, F.lit("Advanced"))
            .when(score >= 40, F.lit("Intermediate"))
            .otherwise(F.lit("Beginner")))


def percent(part: Column, whole: Column) -> Column:
    """Whole-number percentage, quotient first, halves to even; 0 when whole is 0."""
    q = F.try_divide(part.cast("double"), whole.cast("double"))
    return F.coalesce(F.bround(q * 100, 0), F.lit(0.0)).cast("int")


def weight_of(priority: Column) -> Column:
    return (F.when(priority == "High", F.lit(WEIGHTS["High"]))
            .when(priority == "Medium", F.lit(WEIGHTS["Medium"]))
            .otherwise(F.lit(WEIGHTS["Low"])))


def sorted_skills(pairs: Column) -> Column:
    """Skills from an array of (rank, skill) structs, ordered by rank."""
    return F.transform(F.array_sort(pairs), lambda s: s["skill"])


class GapInputs:
    """Shared building blocks of the gap jobs, built lazily from the input tables."""

    def __init__(self, candidates: DataFrame, current: DataFrame, catalog: DataFrame,
                 aliases: DataFrame, top_n: int = 10, title_counts: DataFrame | None = None,
                 titles: DataFrame | None = None):
        """``titles`` may give the column title of the current postings where that is cheaper to read by itself."""
        self.candidates = candidates
        self.current = current
        self.catalog = catalog
        self.aliases = aliases
        self.top_n = top_n
        self._demand: DataFrame | None = None
        self._gap: DataFrame | None = None
        self.title_counts = title_counts
        self.titles = current if titles is None else titles

    def people(self) -> DataFrame:
        """candidate_id, stripped role and its lower-case key."""
        role = strip("role")
        return self.candidates.select(
            "candidate_id", role.alias("role"),
            F.when(role != "", F.lower(role)).alias("role_key"))

    def role_keys(self) -> DataFrame:
        """Distinct candidate role keys as a role table (role = key)."""
        keys = clean_roles(self.candidates).select("role_key").distinct()
        return keys.select(F.col("role_key").alias("role"), "role_key")

    def demand(self) -> DataFrame:
        """Required skills per candidate role key, with the canonical key of each skill.

        At most ``top_n`` rows per distinct role, so it is written once to the
        checkpoint folder and shared by every branch of a report.
        """
        if self._demand is None:
            ensure_checkpoint_dir(self.current.sparkSession)
            if self.title_counts is not None:
                d = demand_from_counts(self.title_counts, self.role_keys(), self.catalog, self.top_n)
            else:
                d = skill_demand(self.current, self.role_keys(), self.catalog, self.top_n)
            d = d.withColumnRenamed("role", "role_key")
            self._demand = d.join(self.required_keys(), "skill", "left").checkpoint()
        return self._demand

    def required_keys(self) -> DataFrame:
        return bounded_broadcast(catalog_keys(self.catalog, self.aliases))

    def held(self) -> DataFrame:
        return candidate_skill_keys(self.candidates, self.aliases, self.catalog) \
            .withColumn("_held", F.lit(True))

    def gap(self) -> DataFrame:
        """candidate_id, role, role_key, rank, skill, priority, status ('have' or 'missing').

        At most ``top_n`` rows per candidate; written once to the checkpoint
        folder so the scores and every detail table read the same rows.
        """
        if self._gap is None:
            self._gap = self._gap_rows().checkpoint()
        return self._gap

    def _gap_rows(self) -> DataFrame:
        req = self.demand()
        rows = self.people().where(F.col("role_key").isNotNull()).join(req, "role_key")
        rows = rows.join(self.held(), ["candidate_id", "key"], "left")
        return rows.select(
            "candidate_id", "role", "role_key", "rank", "skill", "priority",
            F.when(F.col("_held"), F.lit("have")).otherwise(F.lit("missing")).alias("status"))

    def scores(self) -> DataFrame:
        """Per candidate (all of them): counts, held weight, match and readiness."""
        g = self.gap()
        agg = g.groupBy("candidate_id").agg(
            F.count(F.lit(1)).alias("n_required"),
            F.count(F.when(F.col("status") == "have", F.lit(1))).alias("n_have"),
            F.sum(weight_of(F.col("priority"))).alias("w_total"),
            F.sum(F.when(F.col("status") == "have", weight_of(F.col("priority"))).otherwise(0))
            .alias("w_have"),
            F.array_sort(F.collect_list(F.when(F.col("status") == "have",
                                               F.struct("rank", "skill")))).alias("_have"),
            F.array_sort(F.collect_list(F.when(F.col("status") == "missing",
                                               F.struct("rank", "skill")))).alias("_missing"))
        out = self.people().join(agg, "candidate_id", "left")
        n_req = F.coalesce("n_required", F.lit(0))
        score = percent(F.coalesce("w_have", F.lit(0)), F.coalesce("w_total", F.lit(0)))
        return out.select(
            "candidate_id", "role", "role_key",
            n_req.cast("int").alias("n_required"),
            F.coalesce("n_have", F.lit(0)).cast("int").alias("n_have"),
            percent(F.coalesce("n_have", F.lit(0)), n_req).alias("match_score"),
            score.alias("score"),
            readiness_level(score).alias("level"),
            F.when(n_req == 0, F.lit("no_data")).otherwise(F.lit("scored")).alias("kind"),
            F.coalesce(F.transform("_have", lambda s: s["skill"]), empty()).alias("have"),
            F.coalesce(F.transform("_missing", lambda s: s["skill"]), empty()).alias("missing"))


# ------------------------------------------------------------------ single jobs

def skill_gap(inputs: GapInputs) -> DataFrame:
    return inputs.gap().select("candidate_id", "role", "rank", "skill", "status")


def match_score(inputs: GapInputs) -> DataFrame:
    return inputs.scores().select("candidate_id", "n_required", "n_have", "match_score")


def readiness_score(inputs: GapInputs) -> DataFrame:
    return inputs.scores().select("candidate_id", "score", "level", "kind")


def with_area(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add area (from the skill's first catalog row, else Tools) and its display order."""
    areas = literal_map([(r["skill"], r["area"]) for r in first_rows(catalog)])
    area = F.coalesce(lookup(areas, F.col("skill")), F.lit(DEFAULT_AREA))
    order = F.coalesce(F.array_position(F.array(*[F.lit(a) for a in AREAS]), area),
                       F.lit(AREAS.index(DEFAULT_AREA) + 1)).cast("int")
    return df.withColumn("area", area).withColumn("area_order", order)


def group_missing_by_area(inputs: GapInputs) -> DataFrame:
    missing = inputs.gap().where(F.col("status") == "missing")
    return (with_area(missing, inputs.catalog)
            .groupBy("candidate_id", "area_order", "area")
            .agg(sorted_skills(F.collect_list(F.struct("rank", "skill"))).alias("skills")))


def _step_content(label: Column, skills: Column, role: Column) -> Column:
    listed = F.array_join(skills, ", ")
    target = F.coalesce(F.when(role != "", role), F.lit("your chosen role"))
    return (F.when(label == "Overview",
                   F.format_string("You already cover the skills most asked for in %s postings; "
                                   "keep them current with regular practice.", target))
            .when(label == "Projects",
                  F.format_string("Build a small portfolio project for %s that uses the skills "
                                  "from the earlier steps together.", target))
            .when(label == "Interview Prep",
                  F.format_string("Prepare interview stories and exercises for %s roles, "
                                  "covering what you learned.", target))
            .when(label == "Ongoing",
                  F.format_string("Keep learning alongside your projects: %s.", listed))
            .otherwise(F.format_string("%s: study %s with tutorials and hands-on exercises.",
                                       label, listed)))


def learning_roadmap(inputs: GapInputs) -> DataFrame:
    """Study steps per candidate: two missing skills per week for up to four weeks,
    the rest in one Ongoing step, then Projects and Interview Prep; Overview only
    when nothing is missing."""
    missing = inputs.gap().where(F.col("status") == "missing")
    n = F.row_number().over(Window.partitionBy("candidate_id").orderBy("rank"))
    bucketed = missing.withColumn("_n", n).withColumn(
        "step", F.least(F.ceil(F.col("_n") / 2), F.lit(5)).cast("int"))
    study = (bucketed.groupBy("candidate_id", "step")
             .agg(sorted_skills(F.collect_list(F.struct("rank", "skill"))).alias("skills"))
             .withColumn("label", F.when(F.col("step") == 5, F.lit("Ongoing"))
                         .otherwise(F.concat(F.lit("Week "), F.col("step").cast("string")))))
    n_steps = study.groupBy("candidate_id").agg(F.max("step").alias("_last"))
    people = inputs.people().join(n_steps, "candidate_id", "left")
    closing = people.select(
        "candidate_id",
        F.explode(F.when(F.col("_last").isNull(),
                         F.array(F.struct(F.lit(1).alias("step"), F.lit("Overview").alias("label"))))
                  .otherwise(F.array(
                      F.struct((F.col("_last") + 1).cast("int").alias("step"),
                               F.lit("Projects").alias("label")),
                      F.struct((F.col("_last") + 2).cast("int").alias("step"),
                               F.lit("Interview Prep").alias("label"))))).alias("s"))
    closing = closing.select("candidate_id", F.col("s.step").alias("step"),
                             F.col("s.label").alias("label"), empty().alias("skills"))
    steps = study.select("candidate_id", "step", "label", "skills").unionByName(closing)
    roles = inputs.people().select("candidate_id", "role")
    return (steps.join(roles, "candidate_id")
            .select("candidate_id", "step", "label", "skills",
                    _step_content(F.col("label"), F.col("skills"), F.col("role")).alias("content")))


def recommendation_kind(have: Column, missing: Column) -> Column:
    return (F.when((F.size(have) == 0) & (F.size(missing) == 0), F.lit("no_skills_found"))
            .when(F.size(missing) == 0, F.lit("all_covered"))
            .otherwise(F.lit("gap")))


def recommendation_message(kind: Column, role: Column, have: Column, missing: Column) -> Column:
    target = F.coalesce(F.when(role != "", role), F.lit("your chosen role"))
    held = F.when(F.size(have) > 0, F.array_join(have, ", ")).otherwise(
        F.lit("none of the required skills yet"))
    return (F.when(kind == "no_skills_found",
                   F.format_string("No required skills could be found for %s, so there is no "
                                   "gap to report.", target))
            .when(kind == "all_covered",
                  F.format_string("You hold every skill most asked for in %s postings: %s.",
                                  target, F.array_join(have, ", ")))
            .otherwise(F.format_string("For %s you already hold %s. To close the gap, learn %s.",
                                       target, held, F.array_join(missing, ", "))))


def recommendation_text(inputs: GapInputs) -> DataFrame:
    s = inputs.scores()
    kind = recommendation_kind(F.col("have"), F.col("missing"))
    return s.select("candidate_id", kind.alias("kind"), "have", "missing",
                    recommendation_message(kind, F.col("role"), F.col("have"), F.col("missing"))
                    .alias("message"))


def role_market(inputs: GapInputs) -> DataFrame:
    """role_summary for each candidate role key."""
    return role_summary(inputs.current, inputs.role_keys()).withColumnRenamed("role", "role_key")


def gap_report(inputs: GapInputs) -> DataFrame:
    """One row per candidate: status, held and missing skills, scores and advice."""
    s = inputs.scores()
    titles = inputs.titles.select(F.lower("title").alias("title_key")).distinct()
    posted = join_roles(titles, inputs.role_keys()).select(F.col("role").alias("role_key"), F.lit(True).alias("_posted")).distinct()
    n_items = parse_candidate_skills(inputs.candidates).groupBy("candidate_id").agg(
        F.count(F.lit(1)).alias("_items"))
    out = s.join(posted, "role_key", "left").join(n_items, "candidate_id", "left")
    status = (F.when(F.col("_posted").isNull(), F.lit("no_postings"))
              .when(F.coalesce("_items", F.lit(0)) == 0, F.lit("no_candidate_skills"))
              .when(F.col("n_required") == 0, F.lit("no_required_skills"))
              .otherwise(F.lit("ok")))
    kind = recommendation_kind(F.col("have"), F.col("missing"))
    return out.select(
        "candidate_id", "role", status.alias("status"), "have", "missing", "match_score",
        F.col("score").alias("readiness_score"), F.col("level").alias("readiness_level"),
        F.when(status == "ok", recommendation_message(kind, F.col("role"), F.col("have"),
                                                      F.col("missing"))).alias("recommendation"))


def coaching_briefings(inputs: GapInputs) -> DataFrame:
    """A structured briefing for each candidate whose report status is 'ok'."""
    report = gap_report(inputs).where(F.col("status") == "ok").select(
        "candidate_id", "readiness_score", "readiness_level")
    people = inputs.people()
    market = role_market(inputs)
    demand = inputs.demand()
    required = demand.groupBy("role_key").agg(
        sorted_skills(F.collect_list(F.struct("rank", "skill"))).alias("required"))
    areas = group_missing_by_area(inputs).groupBy("candidate_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("area_order", "area", "skills"))),
                    lambda a: F.concat(a["area"], F.lit(": "), F.array_join(a["skills"], ", ")))
        .alias("missing_by_area"))
    out = (report.join(people, "candidate_id")
           .join(market, "role_key", "left")
           .join(required, "role_key", "left")
           .join(areas, "candidate_id", "left"))
    req = F.coalesce("required", empty())
    by_area = F.coalesce("missing_by_area", empty())
    prompt = F.format_string(
        "Coach a candidate aiming for %s. The market shows %d matching postings; common work "
        "type %s, level %s, location %s. Required skills: %s. Missing skills by area: %s. "
        "Readiness: %s (%d/100). Suggest a focused plan.",
        F.col("role"), F.col("num_postings"), F.col("common_work_type"), F.col("common_level"),
        F.col("common_location"), F.array_join(req, ", "),
        F.when(F.size(by_area) > 0, F.array_join(by_area, "; ")).otherwise(F.lit("none")),
        F.col("readiness_level"), F.col("readiness_score"))
    return out.select("candidate_id", "role", "num_postings", "avg_pay", "common_work_type",
                      "common_level", "common_location", req.alias("required"),
                      by_area.alias("missing_by_area"), "readiness_score", "readiness_level",
                      prompt.alias("prompt"))


# ------------------------------------------------------------- across roles

def role_fit(inputs: GapInputs, target_roles: DataFrame) -> DataFrame:
    """Every candidate scored against every target role that has required skills.

    The result has a row for each candidate and role by definition. Held skills
    are matched per (candidate, role) by an equi-join on the canonical key.
    """
    roles = clean_roles(target_roles)
    demand = (skill_demand(inputs.current, roles, inputs.catalog, inputs.top_n)
              .join(inputs.required_keys(), "skill", "left").checkpoint())
    totals = demand.groupBy("role").agg(F.count(F.lit(1)).alias("n_required"),
                                        F.sum(weight_of(F.col("priority"))).alias("w_total"))
    # Candidates meet the roles block by block, so no task or row holds the whole role table.
    blocks = 1 + totals.count() // ROLE_BLOCK
    totals = totals.withColumn("_block", F.pmod(F.xxhash64("role"), F.lit(blocks)))
    hits = (inputs.held().join(demand, "key")
            .groupBy("candidate_id", "role").agg(
                F.count(F.lit(1)).alias("n_have"),
                F.sum(weight_of(F.col("priority"))).alias("w_have")))
    grid = inputs.candidates.select("candidate_id", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("_block"))
    out = (grid.join(bounded_broadcast(totals), "_block").drop("_block")
           .join(hits, ["candidate_id", "role"], "left"))
    score = percent(F.coalesce("w_have", F.lit(0)), F.col("w_total"))
    return out.select(
        "candidate_id", "role",
        percent(F.coalesce("n_have", F.lit(0)), F.col("n_required")).alias("match_score"),
        score.alias("readiness_score"), readiness_level(score).alias("readiness_level"))


def best_roles(inputs: GapInputs, target_roles: DataFrame, top_n: int = 3) -> DataFrame:
    fit = role_fit(inputs, target_roles)
    own = inputs.people().select("candidate_id", F.col("role").alias("_own"))
    ranked = top_k(fit, ["candidate_id"], [F.col("readiness_score").desc(),
                                           F.col("match_score").desc(), F.col("role").asc()], top_n)
    return (ranked.join(own, "candidate_id", "left")
            .select("candidate_id", "rank", "role", "readiness_score", "match_score",
                    F.coalesce(F.col("role") == F.col("_own"), F.lit(False)).alias("chosen")))


def most_missing_skills_by_role(inputs: GapInputs) -> DataFrame:
    g = inputs.gap().where(F.col("status") == "missing")
    counts = g.groupBy("role", "skill").agg(F.count(F.lit(1)).alias("n_missing"),
                                            F.min("rank").alias("_demand_rank"))
    per_role = inputs.people().groupBy("role").agg(F.count(F.lit(1)).alias("n_candidates"))
    ranked = top_k(counts.join(per_role, "role"), ["role"],
                   [F.col("n_missing").desc(), F.col("_demand_rank").asc()], None)
    return ranked.select("role", "rank", "skill", "n_missing", "n_candidates",
                         (F.col("n_missing") / F.col("n_candidates")).alias("missing_share"))


def readiness_distribution_by_role(inputs: GapInputs) -> DataFrame:
    s = inputs.scores()
    return s.groupBy("role", "level").agg(
        F.count(F.lit(1)).alias("n_candidates"),
        F.avg("score").alias("avg_readiness"),
        F.avg("match_score").alias("avg_match"))


def candidate_cohort_gaps(inputs: GapInputs) -> DataFrame:
    """Per desired role and readiness level: the required skills its candidates lack, largest cohorts first.

    Cohorts are numbered over their own small table, one row for each role and level in which someone misses a skill.
    """
    scores = written(inputs.scores().select("candidate_id", "role", "level", "missing"), "cohorts")
    sizes = scores.groupBy("role", "level").agg(F.count(F.lit(1)).alias("n_candidates"))
    gaps = (scores.select("role", "level", F.explode("missing").alias("skill"))
            .groupBy("role", "level", "skill").agg(F.count(F.lit(1)).alias("n_missing")))
    cohorts = sizes.join(gaps.select("role", "level").distinct(), ["role", "level"]).withColumn("_smaller", -F.col("n_candidates"))
    ranked = global_row_number(cohorts, ["_smaller", "role", "level"], "cohort_rank")
    return gaps.join(ranked, ["role", "level"]).select(
        "cohort_rank", "role", "level", "n_candidates", "skill", "n_missing", (F.col("n_missing") / F.col("n_candidates")).alias("missing_share"))


def skill_supply_demand(inputs: GapInputs, posting_counts: DataFrame) -> DataFrame:
    """Per catalog skill: candidates holding it against current postings naming it.

    ``posting_counts`` is (skill, n_postings) over current postings.
    """
    skills = inputs.catalog.select("skill").distinct()
    keyed = inputs.required_keys()
    holders = (inputs.held().join(keyed, "key")
               .groupBy("skill").agg(F.countDistinct("candidate_id").alias("n_candidates")))
    all_c = inputs.candidates.count()
    all_p = inputs.current.count()
    out = skills.join(holders, "skill", "left").join(posting_counts, "skill", "left")
    nc = F.coalesce("n_candidates", F.lit(0)).cast("long")
    np_ = F.coalesce("n_postings", F.lit(0)).cast("long")
    cs = F.coalesce(F.try_divide(nc, F.lit(all_c)), F.lit(0.0)).cast("double")
    ps = F.coalesce(F.try_divide(np_, F.lit(all_p)), F.lit(0.0)).cast("double")
    return out.select("skill", nc.alias("n_candidates"), np_.alias("n_postings"),
                      cs.alias("candidate_share"), ps.alias("posting_share"),
                      (ps - cs).alias("gap"))


def unknown_candidate_skills(candidates: DataFrame, aliases: DataFrame, catalog: DataFrame) -> DataFrame:
    """Typed skills that resolve to no catalog skill, merged by lower case."""
    items = parse_candidate_skills(candidates)
    unknown = canonical_lookup(items, aliases, catalog, "skill").where(~F.col("in_catalog"))
    return (unknown.groupBy(F.lower("canonical").alias("skill_key")).agg(
                F.countDistinct("candidate_id").alias("n_candidates"),
                F.count(F.lit(1)).alias("n_items"),
                F.min("skill").alias("example")))


def posting_matches(inputs: GapInputs, top_n: int = 10) -> DataFrame:
    """For each candidate, the ``top_n`` postings for their role whose named skills
    they cover best (overlap at least 1; ties by job_id).

    Postings with the same role key and the same set of named skills are
    interchangeable except for job_id, so each such group is cut to its
    ``top_n`` smallest job_ids before candidates meet it. In the same way,
    candidates of one role who hold the same catalog skills are solved once, as the
    first of them.
    """
    number = literal_map([(skill, i) for i, (skill, _) in enumerate(catalog_skills(inputs.catalog))])
    tagged = tag_postings(inputs.current.select("job_id", "title", "description"),
                          inputs.catalog, keep=["job_id", "title"])
    named = tagged.select("job_id", F.lower("title").alias("title_key"), F.transform("skills", lambda s: lookup(number, s)).alias("named"))
    # Written before use, because a filter on the skills would repeat the tagging, and titles are read apart.
    named = written(named, "named-skills").where(F.size("named") > 0)
    by_role = join_roles(named, inputs.role_keys()).withColumnRenamed("role", "role_key")
    postings = written(top_k(by_role, ["role_key", "named"], [F.col("job_id").asc()], top_n).select("role_key", "job_id", "named"), "role-postings")

    known = inputs.held().join(inputs.required_keys(), "key").groupBy("candidate_id").agg(
        F.array_sort(F.collect_set(lookup(number, F.col("skill")))).alias("held"))
    alike = Window.partitionBy("role_key", "held")
    people = written(inputs.people().where(F.col("role_key").isNotNull()).join(known, "candidate_id").select(
        "candidate_id", "role_key", "held", F.min("candidate_id").over(alike).alias("holder")), "skill-holders")
    holders = people.where(F.col("candidate_id") == F.col("holder")).select("holder", "role_key", "held").distinct()
    best = best_covered(holders, postings, top_n)
    return people.select("candidate_id", "holder").join(best, "holder").select(
        "candidate_id", "rank", "job_id", "overlap", "n_named", (F.col("overlap") / F.col("n_named")).alias("coverage"))


def next_skill_to_learn(inputs: GapInputs) -> DataFrame:
    """Per candidate: postings of their role that they fully qualify for, and the skill that would open the most others.

    Postings that name the same skills count as one set with a number, and candidates of one role who hold the
    same catalog skills are solved once. Whoever lacks at most one skill of a set holds one of any two
    of its skills, so a set of several is looked up under its two rarest only. Sets of one skill need no lookup
    for those who lack it: each role carries their numbers, at most one per catalog skill.
    """
    labels: dict[str, tuple[int, str]] = {}
    keys = collect_vocabulary(catalog_keys(inputs.catalog, inputs.aliases), ["skill"])
    ordinals = {r["skill"]: r["ordinal"] for r in first_rows(inputs.catalog)}
    for r in keys:
        labels[r["key"]] = min(labels.get(r["key"], (ordinals[r["skill"]], r["skill"])), (ordinals[r["skill"]], r["skill"]))
    key_of = literal_map([(r["skill"], r["key"]) for r in keys])
    tagged = tag_postings(inputs.current.select("title", "description"), inputs.catalog, keep=["title"])
    by_title = tagged.groupBy(F.lower("title").alias("title_key"), "skills").agg(F.count(F.lit(1)).alias("n"))
    # Written before use, because a filter on the skills would repeat the tagging, and titles are read apart.
    needs = written(by_title.select("title_key", "n", F.array_sort(F.array_distinct(F.transform("skills", lambda s: lookup(key_of, s)))).alias("need")), "title-needs")
    sets = written(join_roles(needs, inputs.role_keys(), "title_key").groupBy(F.col("role").alias("role_key"), "need").agg(
        F.sum("n").alias("n")).where(F.size("need") > 0), "skill-sets")
    # One row per catalog skill.
    common = sets.select(F.explode("need").alias("key")).groupBy("key").count()
    rarity = literal_map([(r["key"], r["count"]) for r in collect_vocabulary(common)])
    by_rarity = F.array_sort(F.transform("need", lambda k: F.struct(lookup(rarity, k).alias("n"), k.alias("key"))))["key"]
    probes = sets.withColumn("_probes", F.slice(by_rarity, 1, 2)).select("role_key", "need", "n", "_probes", F.explode("_probes").alias("key"))

    held = inputs.held().where(F.col("key").isin(list(labels))).groupBy("candidate_id").agg(F.array_sort(F.collect_list("key")).alias("held"))
    people = written(inputs.people().join(held, "candidate_id", "left").select("candidate_id", "role_key", F.coalesce("held", empty()).alias("held")), "profiles")
    profiles = people.where(F.col("role_key").isNotNull()).select("role_key", "held").distinct()
    met = profiles.withColumn("key", F.explode("held")).join(probes, ["role_key", "key"]).where(
        (F.col("key") == F.col("_probes")[0]) | ~F.array_contains("held", F.col("_probes")[0]))  # once per set
    lacking = met.select("role_key", "held", "n", F.array_except("need", "held").alias("lacking")).where(F.size("lacking") < 2)
    totals = (lacking.groupBy("role_key", "held", F.get("lacking", F.lit(0)).alias("key")).agg(F.sum("n").alias("n"))
              .groupBy("role_key", "held").agg(F.sum(F.when(F.col("key").isNull(), F.col("n"))).alias("n_open"),
                                               F.map_from_entries(F.collect_list(F.when(F.col("key").isNotNull(), F.struct("key", "n")))).alias("_near")))
    single = sets.where(F.size("need") == 1).groupBy("role_key").agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("need")[0], F.col("n")))).alias("_single"))
    solved = profiles.join(totals, ["role_key", "held"], "left").join(single, "role_key", "left")
    nothing = F.create_map().cast("map<string,bigint>")
    near, alone = F.coalesce("_near", nothing), F.coalesce("_single", nothing)
    order = literal_map([(key, -ordinal) for key, (ordinal, _) in labels.items()])
    zero = F.lit(0).cast("long")
    gains = F.transform(F.array_except(F.array_union(F.map_keys(near), F.map_keys(alone)), F.col("held")), lambda k: F.struct(
        (F.coalesce(F.try_element_at(near, k), zero) + F.coalesce(F.try_element_at(alone, k), zero)).alias("n"), lookup(order, k).alias("order"), k.alias("key")))
    best = solved.select("role_key", "held", "n_open", F.array_max(gains).alias("best"))
    names = literal_map([(key, skill) for key, (_, skill) in labels.items()])
    return people.join(best, ["role_key", "held"], "left").select(
        "candidate_id", F.coalesce("n_open", zero).alias("n_open"), lookup(names, F.col("best.key")).alias("skill"), F.coalesce("best.n", zero).alias("n_unlocked"))


def resume_gap(inputs: GapInputs) -> DataFrame:
    """Skills that each candidate's free text ``resume`` names, against those that their role requires.

    ``inputs.candidates`` has candidate_id, role and resume; no typed skill list is read.
    """
    role = strip("role")
    named = resume_skills(inputs.candidates.select("candidate_id", F.when(role != "", F.lower(role)).alias("role_key"), "resume"), inputs.catalog, inputs.aliases)
    required = inputs.demand().groupBy("role_key").agg(sorted_skills(F.collect_list(F.struct("rank", "skill"))).alias("required"))
    rows = named.join(required, "role_key", "left").withColumn("required", F.coalesce("required", empty()))
    have = F.array_intersect("required", "skills")
    return rows.select("candidate_id", "skills", have.alias("have"), F.array_except("required", "skills").alias("missing"),
                       percent(F.size(have), F.size("required")).alias("match_score"))
