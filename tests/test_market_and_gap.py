"""The Spark jobs against the row-by-row versions in ``brute`` on real tables."""

import re

import pytest
from pyspark.sql import functions as F

import brute
from skillscope.operators import gap, market, postings, roles, skills
from skillscope.operators.postings import current_postings
from skillscope.sources.tables import Tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark, data_root):
    d = f"{data_root}/{request.param}"
    t = Tables(spark, d)
    return d, t, current_postings(t.job_postings)


def _plain(v):
    return None if brute.isnull(v) else v


def test_current_postings(case):
    d, t, cur = case
    want = {r["job_id"]: r for r in brute.current_postings(d)}
    got = {r["job_id"]: r.asDict() for r in cur.collect()}
    assert set(got) == set(want)
    for jid, row in got.items():
        w = want[jid]
        for c in ["title", "description", "pay_period", "work_type", "job_location", "level",
                  "job_domain", "pay", "views", "applies", "company_id"]:
            assert _plain(row[c]) == _plain(w[c]), (jid, c)
        assert row["scraped_at"] == w["scraped_at"].to_pydatetime()


def test_tags_and_role_demand(case):
    d, t, cur = case
    sk = brute.catalog_skills(d)
    posts = brute.current_postings(d)
    tagged = {r["job_id"]: r["skills"] for r in skills.tag_skills_boundary(cur, t.skill_catalog).collect()}
    for p in posts:
        assert tagged[p["job_id"]] == brute.tags(p["description"], sk)
    role_list = brute.clean_role_list(brute.table(d, "target_roles").role)
    order = dict(sk)
    pt = [(p["title"], brute.tags(p["description"], sk)) for p in posts]
    want = sorted((r, *x) for r in role_list for x in brute.demand_for(r.lower(), pt, order))
    got = sorted(tuple(r) for r in market.role_skill_demand(
        cur, roles.clean_roles(t.target_roles), t.skill_catalog).collect())
    assert got == want
    assert len(got) > 0


def test_roles_match_the_titles_that_contain_them(case):
    d, t, cur = case
    titles = cur.select("job_id", F.lower("title").alias("title_key"))
    every_title = roles.clean_roles(cur.select("title").where(F.col("title") != ""), "title")
    few = [(r, r.lower()) for r in ("an", "C", "Data Analyst", "no such title", "É")]
    for table in (every_title, titles.sparkSession.createDataFrame(few, "role string, role_key string")):
        keys, wanted = titles.collect(), table.collect()
        want = sorted((r["job_id"], role) for r in keys for role, key in wanted if key in r["title_key"])
        assert sorted((r["job_id"], r["role"]) for r in roles.join_roles(titles, table).collect()) == want


def test_current_postings_with_few_columns_equal_whole_ones(case):
    d, t, cur = case
    for columns in (["job_id", "title", "pay"], ["level", "work_type", "company_id"]):
        few = postings.current_postings(t.job_postings, columns)
        scans = re.findall(r"ReadSchema: (.*)", few._jdf.queryExecution().executedPlan().toString())
        # Whole rows are read only where scrapes disagree.
        assert "description" not in scans[0] and sum("description" in s for s in scans) == (len(scans) > 1)
        assert sorted(map(repr, few.collect())) == sorted(map(repr, cur.select(*columns).collect()))
    # Made-up scrapes at one time that differ: the whole row decides.
    rows = t.job_postings.limit(1)
    torn = rows.withColumns({"description": F.lit("b"), "level": F.lit("Director")}).unionByName(
        rows.withColumns({"description": F.lit("a"), "level": F.lit("Executive")}))
    assert postings.current_postings(torn, ["level"]).collect() == [("Executive",)]


def test_match_roles_equals_filter_by_title(case):
    d, t, cur = case
    m = roles.match_roles(cur, t.target_roles)
    for role in ["Data Analyst", "C++ Developer (Remote)", "Analyst [Data]*"]:
        via_match = {r[0] for r in m.where(F.col("role") == role).select("job_id").collect()}
        via_filter = {r[0] for r in roles.filter_by_title(cur, role).select("job_id").collect()}
        assert via_match == via_filter
    assert roles.filter_by_title(cur, "   ").count() == 0


def test_role_summary_and_pay(case):
    d, t, cur = case
    posts = brute.current_postings(d)
    role_list = brute.clean_role_list(brute.table(d, "target_roles").role)
    got = {r["role"]: r for r in market.role_summary(cur, roles.clean_roles(t.target_roles)).collect()}
    pay = {r["role"]: r for r in market.salary_stats(cur, roles.clean_roles(t.target_roles)).collect()}
    assert set(got) == set(role_list)
    for role in role_list:
        mine = [p for p in posts if role.lower() in p["title"].lower()]
        assert got[role]["num_postings"] == len(mine)
        pays = [p["pay"] for p in mine if p["pay"] is not None]
        assert pay[role]["n_with_pay"] == len(pays)
        if pays:
            assert got[role]["avg_pay"] == pytest.approx(sum(pays) / len(pays))
            assert pay[role]["highest_pay"] == max(pays) and pay[role]["lowest_pay"] == min(pays)
        for field, col in [("work_type", "common_work_type"), ("level", "common_level"),
                           ("job_location", "common_location")]:
            vals = [p[field] for p in mine if p[field] != "" and p[field].lower() != "not specified"]
            counts = {}
            for v in vals:
                counts[v] = counts.get(v, 0) + 1
            want = min(counts, key=lambda v: (-counts[v], v)) if counts else "Not available"
            assert got[role][col] == want, (role, field)


def _gap_brute(d):
    sk = brute.catalog_skills(d)
    order = dict(sk)
    posts = brute.current_postings(d)
    pt = [(p["title"], brute.tags(p["description"], sk)) for p in posts]
    aliases = dict(zip(brute.table(d, "skill_aliases").alias, brute.table(d, "skill_aliases").skill))
    out = {}
    for c in brute.table(d, "candidates").to_dict("records"):
        role = None if brute.isnull(c["role"]) else c["role"].strip(brute.WS)
        req = brute.demand_for(role.lower(), pt, order) if role else []
        held = {brute.canonical(i, aliases, sk).lower() for i in brute.parse_items(c["skills_raw"])}
        have = [s for _, s, _, _ in req if brute.canonical(s, aliases, sk).lower() in held]
        w = {"High": 3, "Medium": 2, "Low": 1}
        wt = sum(w[p] for *_, p in req)
        wh = sum(w[p] for _, s, _, p in req if s in have)
        out[c["candidate_id"]] = (len(req), len(have), brute.round_half_even_pct(len(have), len(req)),
                                  brute.round_half_even_pct(wh, wt))
    return out


def test_scores_match_brute_force(case):
    d, t, cur = case
    inputs = gap.GapInputs(t.candidates, cur, t.skill_catalog, t.skill_aliases)
    got = {r["candidate_id"]: (r["n_required"], r["n_have"], r["match_score"], r["score"])
           for r in inputs.scores().collect()}
    assert got == _gap_brute(d)


def test_gap_laws_and_roadmap(case):
    d, t, cur = case
    inputs = gap.GapInputs(t.candidates, cur, t.skill_catalog, t.skill_aliases)
    g = gap.skill_gap(inputs)
    per = g.groupBy("candidate_id").agg(F.count(F.lit(1)).alias("n"),
                                        F.countDistinct("rank").alias("r"))
    assert per.where(F.col("n") != F.col("r")).count() == 0
    road = gap.learning_roadmap(inputs)
    missing = {r[0]: r[1] for r in g.where(F.col("status") == "missing").groupBy("candidate_id")
               .agg(F.count(F.lit(1))).collect()}
    labels = {}
    for r in road.orderBy("candidate_id", "step").collect():
        labels.setdefault(r["candidate_id"], []).append((r["label"], len(r["skills"])))
    assert len(labels) == t.candidates.count()
    for cid, steps in labels.items():
        k = missing.get(cid, 0)
        if k == 0:
            assert steps == [("Overview", 0)]
            continue
        weeks = min(4, -(-k // 2))
        want = [(f"Week {i}", min(2, k - 2 * (i - 1))) for i in range(1, weeks + 1)]
        if k > 8:
            want.append(("Ongoing", k - 8))
        want += [("Projects", 0), ("Interview Prep", 0)]
        assert steps == want, cid


def test_posting_matches_brute_force(case):
    d, t, cur = case
    sk = brute.catalog_skills(d)
    aliases = dict(zip(brute.table(d, "skill_aliases").alias, brute.table(d, "skill_aliases").skill))
    posts = [(p["job_id"], p["title"].lower(), brute.tags(p["description"], sk))
             for p in brute.current_postings(d)]
    want = set()
    for c in brute.table(d, "candidates").to_dict("records"):
        role = None if brute.isnull(c["role"]) else c["role"].strip(brute.WS)
        if not role:
            continue
        held = {brute.canonical(i, aliases, sk).lower() for i in brute.parse_items(c["skills_raw"])}
        scored = []
        for jid, title, tg in posts:
            if role.lower() in title:
                ov = sum(1 for s in tg if brute.canonical(s, aliases, sk).lower() in held)
                if ov >= 1:
                    scored.append((-ov, jid, len(tg)))
        for rank, (neg, jid, n) in enumerate(sorted(scored)[:10], start=1):
            want.add((c["candidate_id"], rank, jid, -neg, n))
    inputs = gap.GapInputs(t.candidates, cur, t.skill_catalog, t.skill_aliases)
    got = {tuple(r)[:5] for r in gap.posting_matches(inputs).collect()}
    assert got == want


def _candidate_view(d):
    """Per candidate: stripped role, required [(rank, skill, priority)], held keys."""
    sk = brute.catalog_skills(d)
    order = dict(sk)
    posts = brute.current_postings(d)
    pt = [(p["title"], brute.tags(p["description"], sk)) for p in posts]
    aliases = dict(zip(brute.table(d, "skill_aliases").alias, brute.table(d, "skill_aliases").skill))
    cache, out = {}, {}
    for c in brute.table(d, "candidates").to_dict("records"):
        role = None if brute.isnull(c["role"]) else c["role"].strip(brute.WS)
        key = role.lower() if role else None
        if key and key not in cache:
            cache[key] = brute.demand_for(key, pt, order)
        req = [(r, s, p) for r, s, _, p in cache.get(key, [])] if key else []
        held = {brute.canonical(i, aliases, sk).lower() for i in brute.parse_items(c["skills_raw"])}
        have = [s for _, s, _ in req if brute.canonical(s, aliases, sk).lower() in held]
        out[c["candidate_id"]] = (role, req, have, held)
    return out, sk, aliases, pt, order


def test_gap_derived_tables(case):
    d, t, cur = case
    view, sk, aliases, pt, order = _candidate_view(d)
    inputs = gap.GapInputs(t.candidates, cur, t.skill_catalog, t.skill_aliases)
    rec = {r["candidate_id"]: r for r in gap.recommendation_text(inputs).collect()}
    areas = dict((s, a) for s, a in zip(brute.table(d, "skill_catalog").sort_values("ordinal", ascending=False).skill,
                                        brute.table(d, "skill_catalog").sort_values("ordinal", ascending=False).area))
    area_order = ["Frontend", "Backend", "Database", "Cloud", "Tools", "Soft Skills"]
    grouped = {}
    for r in gap.group_missing_by_area(inputs).collect():
        grouped.setdefault(r["candidate_id"], []).append((r["area_order"], r["area"], r["skills"]))
    miss_count, per_role = {}, {}
    for cid, (role, req, have, _) in view.items():
        missing = [s for _, s, _ in req if s not in have]
        r = rec[cid]
        assert r["have"] == have and r["missing"] == missing
        kind = "no_skills_found" if not have and not missing else "all_covered" if not missing else "gap"
        assert r["kind"] == kind
        if kind == "gap":
            for s in have + missing:
                assert s in r["message"]
        want_groups = {}
        for s in missing:
            a = areas.get(s, "Tools")
            want_groups.setdefault(a, []).append(s)
        want = sorted((area_order.index(a) + 1, a, v) for a, v in want_groups.items())
        assert sorted(grouped.get(cid, [])) == want
        per_role[role] = per_role.get(role, 0) + 1
        for rank, s, _ in req:
            if s not in have:
                miss_count[(role, s)] = (miss_count.get((role, s), (0, rank))[0] + 1, rank)
    most = {(r["role"], r["skill"]): r for r in gap.most_missing_skills_by_role(inputs).collect()}
    assert set(most) == set(miss_count)
    for (role, s), (n, _) in miss_count.items():
        assert most[(role, s)]["n_missing"] == n and most[(role, s)]["n_candidates"] == per_role[role]


def test_role_fit_and_best_roles(case):
    d, t, cur = case
    view, sk, aliases, pt, order = _candidate_view(d)
    roles_list = brute.clean_role_list(brute.table(d, "target_roles").role)
    demand = {r: brute.demand_for(r.lower(), pt, order) for r in roles_list}
    demand = {r: v for r, v in demand.items() if v}
    w = {"High": 3, "Medium": 2, "Low": 1}
    want = {}
    for cid, (_, _, _, held) in view.items():
        for r, req in demand.items():
            hv = [(s, p) for _, s, _, p in req if brute.canonical(s, aliases, sk).lower() in held]
            want[(cid, r)] = (brute.round_half_even_pct(len(hv), len(req)),
                              brute.round_half_even_pct(sum(w[p] for _, p in hv), sum(w[p] for *_, p in req)))
    inputs = gap.GapInputs(t.candidates, cur, t.skill_catalog, t.skill_aliases)
    fit = {(r["candidate_id"], r["role"]): (r["match_score"], r["readiness_score"])
           for r in gap.role_fit(inputs, t.target_roles).collect()}
    assert fit == want
    best = gap.best_roles(inputs, t.target_roles).collect()
    for r in best:
        assert r["rank"] <= 3
    top1 = {r["candidate_id"]: r["role"] for r in best if r["rank"] == 1}
    for cid in view:
        cands = sorted(((-want[(cid, r)][1], -want[(cid, r)][0], r) for r in demand))
        if cands:
            assert top1[cid] == cands[0][2]


def test_approximate_queries_within_bounds(case):
    d, t, cur = case
    posts = brute.current_postings(d)
    target = roles.clean_roles(t.target_roles)
    role_list = brute.clean_role_list(brute.table(d, "target_roles").role)
    est = {r["role"]: r for r in market.distinct_company_estimate(cur, target).collect()}
    quant = {r["role"]: r for r in market.approx_pay_quantiles(cur, target).collect()}
    for role in role_list:
        mine = [p for p in posts if role.lower() in p["title"].lower()]
        if not mine:
            assert role not in est
            continue
        exact = len({int(p["company_id"]) for p in mine if not brute.isnull(p["company_id"])})
        got = est[role]["companies_est"]
        assert abs(got - exact) <= (1 if exact < 100 else 0.05 * exact)
        assert est[role]["num_postings"] == len(mine)
        pays = sorted(p["pay"] for p in mine if p["pay"] is not None)
        if not pays:
            continue
        n = len(pays)
        assert quant[role]["n"] == n
        for q, col in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75"), (0.9, "q90")]:
            target_rank = -(-q * n // 1)
            ranks = [i + 1 for i, v in enumerate(pays) if v == quant[role][col]]
            assert ranks and min(abs(r - target_rank) for r in ranks) <= max(0.01 * n, 1)
    from skillscope.operators import analysis
    freq = {r["skill"]: r["count_est"] for r in analysis.frequent_skills(cur, t.skill_catalog).collect()}
    sk = brute.catalog_skills(d)
    counts = {}
    for p in posts:
        for s in brute.tags(p["description"], sk):
            counts[s] = counts.get(s, 0) + 1
    n = len(posts)
    for s, c in counts.items():
        if c >= 0.01 * n:
            assert s in freq and abs(freq[s] - c) <= 0.001 * n
        if c < 0.009 * n:
            assert s not in freq


def test_report_status_and_briefings(case):
    d, t, cur = case
    view, sk, aliases, pt, order = _candidate_view(d)
    titles = [title.lower() for title, _ in pt]
    raw = {c["candidate_id"]: c for c in brute.table(d, "candidates").to_dict("records")}
    inputs = gap.GapInputs(t.candidates, cur, t.skill_catalog, t.skill_aliases)
    report = {r["candidate_id"]: r for r in gap.gap_report(inputs).collect()}
    brief = {r["candidate_id"]: r for r in gap.coaching_briefings(inputs).collect()}
    assert set(report) == set(view)
    for cid, (role, req, have, _) in view.items():
        if not role or not any(role.lower() in x for x in titles):
            status = "no_postings"
        elif not brute.parse_items(raw[cid]["skills_raw"]):
            status = "no_candidate_skills"
        elif not req:
            status = "no_required_skills"
        else:
            status = "ok"
        r = report[cid]
        assert r["status"] == status, cid
        assert (r["recommendation"] is not None) == (status == "ok")
        assert (cid in brief) == (status == "ok")
        if status == "ok":
            b = brief[cid]
            assert b["required"] == [s for _, s, _ in req]
            assert b["readiness_level"] == r["readiness_level"]
            missing = [s for _, s, _ in req if s not in have]
            listed = ", ".join(b["missing_by_area"])
            assert all(s in listed for s in missing)
            assert role in b["prompt"] and b["readiness_level"] in b["prompt"]
