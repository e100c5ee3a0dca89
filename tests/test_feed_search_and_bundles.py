"""Feed audit, suspect pay, search, new terms, bundles, pay premiums and stored plans against row-by-row Python."""

import math
import re
import statistics
import unicodedata
from collections import Counter, defaultdict
from datetime import datetime

import brute
import numpy as np
import pytest
from pyspark.sql import functions as F

from skillscope.operators import audit, bundles, gap
from skillscope.operators.postings import current_postings
from skillscope.operators.roles import clean_roles
from skillscope.plans import analysis_jobs, market_jobs
from skillscope.plans.candidate_plans import CandidatePlans
from skillscope.sources.tables import Tables

FOLDERS = pytest.mark.parametrize("folder", ["sf0.01", "odd"])
PER_YEAR = {"YEARLY": 1, "MONTHLY": 12, "BIWEEKLY": 26, "WEEKLY": 52, "HOURLY": 2080}


def yearly(post):
    period = post["pay_period"].upper()
    if post["pay"] is None or period not in PER_YEAR:
        return None
    return post["pay"] if period == "HOURLY" and post["pay"] >= 10000 else post["pay"] * PER_YEAR[period]


@FOLDERS
def test_feed_audit(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    days = defaultdict(list)
    for row in brute.table(d, "job_postings").to_dict("records"):
        days[row["scraped_at"].date()].append(row)
    values, before = defaultdict(list), None
    for day, rows in sorted(days.items()):
        values["rows"].append((day, len(rows)))
        values["gap"].append((day, (day - before).days if before else 1))
        bad = [not brute.isnull(r["compensation"]) and r["compensation"].strip(brute.WS) and brute.strict_pay(r["compensation"]) is None for r in rows]
        values["bad_pay"].append((day, sum(map(bool, bad)) / len(rows)))
        for c in brute.RAW:
            if c not in ("job_id", "listed_at", "scraped_at"):
                values[f"null_{c}"].append((day, sum(brute.isnull(r[c]) for r in rows) / len(rows)))
        before = day
    want = {}
    for measure, series in values.items():
        for i, (day, value) in enumerate(series):
            expected = statistics.median(v for _, v in series[i - 7:i]) if i >= 7 else None
            if expected is None:
                alarm = False
            elif measure in ("rows", "gap"):
                alarm = value < expected / 2 or value > 2 * expected
            else:
                alarm = round(abs(value - expected), 9) > 0.1
            want[day, measure] = (value, expected, alarm)
    got = market_jobs.daily_feed_audit(spark, d).collect()
    assert len(got) == len(want) and {(r.day, r.measure): (r.value, r.expected, r.alarm) for r in got} == want


@FOLDERS
def test_suspect_pay_and_figures_without_it(spark, data_root, folder, tmp_path):
    d = f"{data_root}/{folder}"
    t = Tables(spark, d)
    out = audit.suspect_pay(current_postings(t.job_postings), clean_roles(t.target_roles), str(tmp_path / "stats"))
    got = {(r.role, r.job_id): r for r in out.collect()}
    stats = {r.role: r for r in spark.read.parquet(str(tmp_path / "stats")).collect()}
    posts, want = brute.current_postings(d), set()
    for role in brute.clean_role_list(brute.table(d, "target_roles").role):
        mine = [p for p in posts if role.lower() in p["title"].lower() and p["pay"] is not None]
        pays = [yearly(p) for p in mine if yearly(p) is not None]
        odd = set()
        if pays:
            q1, q3 = np.percentile(pays, [25, 75])
            low, high = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
            odd = {p["job_id"] for p in mine if yearly(p) is not None and not low <= yearly(p) <= high}
        want |= {(role, j) for j in odd}
        rest = [p["pay"] for p in mine if p["job_id"] not in odd]
        assert (stats[role].n_with_pay, stats[role].highest_pay) == (len(rest), max(rest, default=None))
    assert set(got) == want


def words(text):
    return "".join(c if unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd" or c in "+#" else " " for c in text.lower()).split()


@FOLDERS
def test_search_ranks_by_relevance(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    texts = {p["job_id"]: Counter(words(" ".join("" if p[c] == brute.PH else p[c] for c in ("title", "description")))) for p in brute.current_postings(d)}
    mean = sum(t.total() for t in texts.values()) / len(texts)
    searches = {r.lower().strip(brute.WS) for r in brute.table(d, "candidates").role if not brute.isnull(r)} - {""}
    want = {}
    for search in searches:
        scores = Counter()
        for w in set(words(search)):
            n = sum(w in t for t in texts.values())
            for job, t in texts.items():
                if w in t:
                    scores[job] += math.log(1 + (len(texts) - n + .5) / (n + .5)) * 2.2 * t[w] / (t[w] + 1.2 * (.25 + .75 * t.total() / mean))
        for rank, (score, job) in enumerate(sorted((-round(s, 6), j) for j, s in scores.items())[:10], 1):
            want[search, rank] = (job, -score)
    got = {(r.search, r.rank): (r.job_id, r.score) for r in analysis_jobs.search_postings(spark, d).collect()}
    assert got.keys() == want.keys() and want
    for key, (job, score) in want.items():
        assert got[key] == (job, pytest.approx(score, abs=2e-6)), key


@FOLDERS
def test_new_terms_stand_beside_known_ones(spark, data_root, folder):
    d = f"{data_root}/{folder}"

    def form(text):
        return re.sub(r"\s+", " ", text.lower().strip(brute.WS))
    rows = brute.table(d, "skill_catalog").sort_values("ordinal").to_dict("records")
    known, of_skill = {}, {}
    for r in rows:
        known.setdefault(form(r["skill"]), r["area"])
        of_skill.setdefault(r["skill"], (r["ordinal"], r["area"]))
    aliases = brute.table(d, "skill_aliases").to_dict("records")
    for a in sorted(aliases, key=lambda a: of_skill.get(a["skill"], (1e9, None))[0]):
        known.setdefault(form(a["alias"]), of_skill.get(a["skill"], (0, None))[1])
    total, beside = Counter(), defaultdict(Counter)
    for p in brute.current_postings(d):
        found = set()
        for part in re.split(r"[:\r\n]|[.!?](?=\s|\Z)", p["description"]):
            items = [i for i in map(form, re.split("[,;]", part)) if i]
            for a, b in [*zip(items, items[1:]), *zip(items[1:], items)]:
                if a not in known and b in known and len(a.split(" ")) <= 3:
                    found.add((a, known[b]))
        total.update({term for term, _ in found})
        for term, area in found:
            if area:
                beside[term][area] += 1
    want = {t: (n, min(beside[t], key=lambda a: (-beside[t][a], a), default=None)) for t, n in total.items()}
    assert {r.term: (r.n_postings, r.area) for r in analysis_jobs.new_skill_terms(spark, d).collect()} == want and want


def closed(baskets, least):
    """Closed sets by intersecting baskets until nothing new appears."""
    found = {frozenset.intersection(*baskets)}
    for basket in set(baskets):
        found |= {basket & other for other in found} | {basket}
    counts = {s: sum(s <= b for b in baskets) for s in found}
    return {s: n for s, n in counts.items() if n >= least}


def test_closed_sets_of_many_items(spark):
    rng = np.random.default_rng(5)
    # Items on both sides of a mask word, one of them in every basket.
    baskets = [frozenset({60, *(int(i) for i in rng.choice([0, 1, 2, 61, 62, 63, 64, 129], size=rng.integers(0, 7), replace=False))}) for _ in range(60)]
    rows = spark.createDataFrame([(sorted(b), n) for b, n in Counter(baskets).items()], "items array<int>, n long")
    got = bundles.closed_sets(rows, 130, 4).collect()
    assert len(got) == len({tuple(r.members) for r in got})
    assert {frozenset(r.members): r.n for r in got} == closed(baskets, 4)


def test_bundles_and_their_lift(spark, sf001):
    catalog = [s for s, _ in brute.catalog_skills(sf001)]
    baskets = [frozenset(brute.tags(p["description"], brute.catalog_skills(sf001))) for p in brute.current_postings(sf001)]
    n, single = len(baskets), Counter(s for b in baskets for s in b)
    common = [frozenset(s for s in b if single[s] / n >= 0.01) for b in baskets]
    want = sorted((-k, -len(s), sorted(map(catalog.index, s))) for s, k in closed(common, 0.01 * n).items() if len(s) >= 3)
    got = sorted(analysis_jobs.skill_bundles(spark, sf001).collect(), key=lambda r: r.rank)
    assert [(r.rank, r.n_postings, r.skills) for r in got] == [(i, -k, [catalog[j] for j in s]) for i, (k, _, s) in enumerate(want, 1)] and want
    for r in got:
        assert r.lift == pytest.approx(r.n_postings / n / math.prod(single[s] / n for s in r.skills))


def test_pay_premium_solves_its_equations(spark, sf001):
    catalog = brute.catalog_skills(sf001)
    posts = [p for p in brute.current_postings(sf001) if (yearly(p) or 0) > 0]
    marks = [[*(("skill", s) for s in brute.tags(p["description"], catalog)), ("level", p["level"]), ("domain", p["job_domain"])] for p in posts]
    names = sorted({m for row in marks for m in row})
    x = np.array([[m in row for m in names] for row in map(set, marks)], dtype=float)
    y = np.log([yearly(p) for p in posts])
    centred = x - x.mean(axis=0)
    weights = np.linalg.solve(centred.T @ centred + np.eye(len(names)), centred.T @ (y - y.mean()))
    got = {r.skill: (r.n_postings, r.pay_factor) for r in analysis_jobs.skill_pay_premium(spark, sf001).collect()}
    want = {name: (x[:, i].sum(), pytest.approx(math.exp(weights[i]), rel=1e-6)) for i, (kind, name) in enumerate(names) if kind == "skill"}
    assert got == want


def test_plans_follow_each_batch(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    early = F.col("scraped_at") < F.lit(datetime(2026, 6, 1)).cast("timestamp_ntz")
    plans = CandidatePlans(spark, str(tmp_path / "plans"))
    people = (t.candidates, t.skill_catalog, t.skill_aliases)
    plans.refresh(t.job_postings.where(early), *people)
    # What a refresh that stopped halfway leaves behind: merged rows and a version that never became complete.
    plans.store.merge(t.job_postings.where(~early).where("job_id % 2 = 0"))
    t.skill_catalog.write.parquet(f"{plans.plans}/v000000000002/required_skills")
    changes = {r.candidate_id: r for r in plans.refresh(t.job_postings.where(~early), *people).collect()}

    def state(feed):
        inputs = gap.GapInputs(t.candidates, current_postings(feed), t.skill_catalog, t.skill_aliases)
        required = defaultdict(list)
        for r in gap.skill_gap(inputs).orderBy("rank").collect():
            required[r.candidate_id].append(r.skill)
        return {r.candidate_id: (r.score, r.level, required[r.candidate_id]) for r in gap.readiness_score(inputs).collect()}
    old, new = state(t.job_postings.where(early)), state(t.job_postings)
    want = {c for c in new if old[c][0] != new[c][0] or set(old[c][2]) != set(new[c][2])}
    assert set(changes) == want and want
    for c, r in changes.items():
        assert (r.score_before, r.level_before, r.score_after, r.level_after) == (*old[c][:2], *new[c][:2])
        assert r.added == [s for s in new[c][2] if s not in old[c][2]] and r.dropped == [s for s in old[c][2] if s not in new[c][2]]
    report = sorted(map(str, plans.table("candidate_gap_report").collect()))
    assert plans.refresh(t.job_postings.where(~early), *people).isEmpty()
    assert sorted(map(str, plans.table("candidate_gap_report").collect())) == report
