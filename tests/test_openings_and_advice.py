"""Openings, next skills, résumé skills, demand forecasts and merged exports against row-by-row Python."""

from datetime import timedelta

import brute
import pytest
from pyspark.sql import functions as F

from skillscope.operators import gap
from skillscope.functions.text import WHITESPACE
from skillscope.operators.duplicates import has_shingles, shingle_sets
from skillscope.operators.postings import current_postings
from skillscope.plans import analysis_jobs, gap_jobs
from skillscope.sources import csv_files
from skillscope.sources.tables import CANDIDATES_DDL, Tables

FOLDERS = pytest.mark.parametrize("folder", ["sf0.01", "odd"])


def shingles(text):
    words = text.lower().split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


@FOLDERS
def test_reposts_are_one_opening(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    posts = brute.current_postings(d)
    by_text = {}
    for p in posts:
        by_text.setdefault(p["description"], []).append(p)
    sets = [(s, ps) for text, ps in by_text.items() if (s := shingles(text))]
    opening = {p["job_id"]: p["job_id"] for p in posts}
    parent = list(range(len(sets)))

    def root(i):
        return i if parent[i] == i else root(parent[i])

    holders = {}
    for i, (s, _) in enumerate(sets):
        shared = {}
        for g in s:
            for j in holders.setdefault(g, []):
                shared[j] = shared.get(j, 0) + 1
            holders[g].append(i)
        for j, n in shared.items():
            if n >= 0.8 * (len(s) + len(sets[j][0]) - n):
                parent[root(i)] = root(j)
    for i, (_, ps) in enumerate(sets):
        opening.update({p["job_id"]: f"text {root(i)}" for p in ps})
    got = {r.role: r for r in analysis_jobs.role_openings(spark, d).collect()}
    assert set(got) == set(brute.clean_role_list(brute.table(d, "target_roles").role))
    for role, r in got.items():
        mine = [p["job_id"] for p in posts if role.lower() in p["title"].lower()]
        assert r.n_postings == len(mine)
        assert abs(r.n_openings - len({opening[j] for j in mine})) <= max(1, 0.02 * len(mine))


def best_next_skill(needs, held, catalog, key_of):
    """Number of open postings, and the skill that opens the most others with how many."""
    n_open = sum(bool(n) and n <= held for n in needs)
    gains = [(sum(bool(n) and not n <= held and n <= held | {key_of[s]} for n in needs), -o, s) for s, o in catalog]
    gain, _, skill = max(gains)
    return n_open, skill if gain else None, gain


@FOLDERS
def test_next_skill_opens_the_most_postings(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    catalog = brute.catalog_skills(d)
    aliases = dict(brute.table(d, "skill_aliases")[["alias", "skill"]].values)
    key_of = {s: brute.canonical(s, aliases, catalog).lower() for s, _ in catalog}
    posts = [(p["title"].lower(), frozenset(key_of[s] for s in brute.tags(p["description"], catalog))) for p in brute.current_postings(d)]
    rows = brute.table(d, "candidates").to_dict("records")[:150]
    got = {r.candidate_id: (r.n_open, r.skill, r.n_unlocked) for r in gap_jobs.next_skill_to_learn(spark, d).collect()}
    assert len(got) == Tables(spark, d).candidates.select("candidate_id").distinct().count()
    for row in rows:
        role = "" if brute.isnull(row["role"]) else row["role"].strip(brute.WS).lower()
        held = {brute.canonical(i, aliases, catalog).lower() for i in brute.parse_items(row["skills_raw"])}
        assert got[row["candidate_id"]] == best_next_skill([n for t, n in posts if role and role in t], held, catalog, key_of), row


def test_resumes_name_skills_by_any_of_their_names(spark, sf001):
    t = Tables(spark, sf001)
    # Résumés made up for this test.
    texts = ["I run K8S and sql at work; excellent laws.", None, "", "Powerbi, Python3 and PYTHON"]
    resumes = spark.createDataFrame([(i, " data analyst ", text) for i, text in enumerate(texts)] + [(9, None, "SQL")], "candidate_id long, role string, resume string")
    found = {r.candidate_id: r for r in gap.resume_gap(gap.GapInputs(resumes, current_postings(t.job_postings), t.skill_catalog, t.skill_aliases)).collect()}
    assert {i: set(r.skills) for i, r in found.items()} == {0: {"SQL", "Kubernetes"}, 1: set(), 2: set(), 3: {"Python", "Power BI"}, 9: {"SQL"}}
    assert (found[9].have, found[9].missing, found[9].match_score) == ([], [], 0)
    required = found[1].missing
    assert len(required) == 10 and all(sorted(r.have + r.missing) == sorted(required) for i, r in found.items() if i < 9)
    typed = spark.createDataFrame([(0, "Data Analyst", "k8s, sql")], CANDIDATES_DDL)
    score = gap.match_score(gap.GapInputs(typed, current_postings(t.job_postings), t.skill_catalog, t.skill_aliases)).first().match_score
    assert found[0].match_score == score


def test_forecast_of_weekly_shares(spark, sf001):
    rows = analysis_jobs.skill_demand_forecast(spark, sf001).collect()
    catalog = brute.catalog_skills(sf001)
    posts = [(p["listed_at"].date(), set(brute.tags(p["description"], catalog))) for p in brute.current_postings(sf001)]
    latest = max(day for day, _ in posts)
    assert len(rows) == 8 * len(catalog) == len({(r.skill, r.week_start) for r in rows})
    for r in rows:
        assert 0 <= r.predicted_share <= 1 and (latest - r.week_start).days % 7 == 6
        week = [skills for day, skills in posts if 0 <= (day - r.week_start).days < 7]
        if r.week_start > latest:
            assert r.actual_share is None and r.week_start <= latest + timedelta(days=22)
        else:
            assert r.actual_share == pytest.approx(sum(r.skill in s for s in week) / len(week))


def test_exports_of_different_layout_merge_by_column_name(spark, tmp_path):
    # Exports made up for this test.
    files = {"text": 'job_id,compensation,title\n1,-500,"a\nb"\n2,"$1,000.50",NA\n2,"$1,000.50",NA\n', "number": "title,company_id,compensation,job_id\n x ,2048113.0,-500.0,3\n,,,4\n"}
    for name, text in files.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "part.csv").write_text(text)
    merged = csv_files.merge_exports(spark, {name: str(tmp_path / name) for name in files}, numeric_pay={"number"})
    assert sorted(map(tuple, merged.select("job_id", "source", "title", "compensation", "company_id").collect()), key=str) == [
        (1, "text", "a\nb", 500.0, None), (2, "text", None, 1000.5, None), (2, "text", None, 1000.5, None),
        (3, "number", " x ", -500.0, 2048113), (4, "number", None, None, None)]
    assert merged.where(F.col("level").isNotNull()).count() == 0


def test_shingles_are_runs_of_five_words(spark):
    texts = ["One two three\n\nfour five  six", " one two three four\t", "a b c d e", "", None, "a a a a a a a"]
    rows = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "digest string, d string")
    found = {r["digest"]: r["sh"] for r in shingle_sets(rows.where(has_shingles(F.col("d")))).collect()}

    def hashed(*shingles):
        return list(spark.range(1).select(*[F.xxhash64(F.lit(s)) for s in shingles]).first())

    assert found == {"0": hashed("one two three four five", "two three four five six"), "2": hashed("a b c d e"), "5": hashed("a a a a a")}


def test_shingles_stay_inside_their_text(spark):
    # More texts than are cut at a time, with every kind of space, and some too short for a shingle.
    texts = [WHITESPACE[i % len(WHITESPACE)].join(f"w{i}x{n}" for n in range(i % 9)) + " " * (i % 3) for i in range(450)]
    df = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "digest string, d string").coalesce(1)
    found = {r["digest"]: len(r["sh"]) for r in shingle_sets(df).collect()}
    assert found == {str(i): max(i % 9 - 4, 0) for i in range(450)}
    one = shingle_sets(df.where("digest = '448'")).first()["sh"]  # made of seven words
    words = texts[448].split()
    assert one == list(spark.range(1).select(*[F.xxhash64(F.lit(" ".join(words[i:i + 5]))) for i in range(3)]).first())
