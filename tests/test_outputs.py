"""Written tables that replace earlier ones, the reports' detail tables, and counts over the corpus in plain Python."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import brute
from skillscope.operators import prepare, profiling
from skillscope.operators.postings import current_postings
from skillscope.operators.roles import clean_roles
from skillscope.plans import gap_jobs, prepare_jobs, reports
from skillscope.sources.csv_files import read_csv_folder, write_csv_folder
from skillscope.sources.tables import Tables


def test_an_export_replaces_the_earlier_one(spark, tmp_path):
    path = str(tmp_path / "export")
    write_csv_folder(spark.createDataFrame([(1, "old"), (2, "old")], "id int, text string"), path)
    write_csv_folder(spark.createDataFrame([(3, "new")], "id int, text string"), path)
    assert [tuple(r) for r in read_csv_folder(spark, path, "id int, text string").collect()] == [(3, "new")]
    failing = spark.range(1).select(F.raise_error(F.lit("the source broke off")).cast("int").alias("id"), F.lit("x").alias("text"))
    with pytest.raises(Exception, match="broke off"):
        write_csv_folder(failing, path)
    assert [tuple(r) for r in read_csv_folder(spark, path, "id int, text string").collect()] == [(3, "new")]


def test_prepared_postings_replace_earlier_ones(spark, sf001, tmp_path):
    t, out = Tables(spark, sf001), str(tmp_path / "prepared")
    rules = prepare_jobs.text_rules(t)
    first = prepare_jobs.write_prepared(t.job_postings, rules, out).count()
    second = prepare_jobs.write_prepared(t.job_postings.limit(7), rules, out)
    assert first > 7 >= second.count() > 0


@pytest.fixture(scope="module")
def postings(sf001):
    return brute.current_postings(sf001)


def matching(postings, role):
    return [p for p in postings if role.lower() in (p["title"] or "").lower()]


def ranked(values, n=None):
    return [(i, v, c) for i, (v, c) in enumerate(sorted(Counter(values).items(), key=lambda x: (-x[1], x[0]))[:n], 1)]


def test_market_report_tables_hold_the_counts_of_each_role(spark, sf001, postings, tmp_path):
    t, out = Tables(spark, sf001), str(tmp_path / "market")
    roles = clean_roles(t.target_roles)
    reports.market_report(current_postings(t.job_postings), roles, t.skill_catalog, out)

    def rows(name):
        return sorted(map(tuple, spark.read.parquet(f"{out}/{name}").collect()))

    names = [r["role"] for r in roles.collect()]
    matched = {role: matching(postings, role) for role in names}
    assert rows("work_type_distribution") == sorted((r, *x) for r in names for x in ranked(p["work_type"] for p in matched[r]))
    assert rows("level_distribution") == sorted((r, *x) for r in names for x in ranked(p["level"] for p in matched[r]))
    assert rows("top_domains") == sorted((r, *x) for r in names for x in ranked((p["job_domain"] for p in matched[r] if p["job_domain"] != "Not Specified"), 6))
    assert rows("top_companies") == sorted((r, i, str(int(v)), n) for r in names
                                           for i, v, n in ranked((p["company_id"] for p in matched[r] if not brute.isnull(p["company_id"])), 5))
    assert [r[:3] for r in rows("sample_postings")] == sorted(
        (r, i, job) for r in names for i, job in enumerate(sorted(p["job_id"] for p in matched[r])[:10], 1))


def test_candidate_report_tables_hold_each_candidates_skills(spark, sf001, tmp_path):
    out = str(tmp_path / "gaps")
    report = {r["candidate_id"]: r for r in reports.candidate_report(gap_jobs.report_inputs(spark, sf001), out).collect()}
    missing = {}
    for row in spark.read.parquet(f"{out}/skill_gap").where("status = 'missing'").collect():
        missing.setdefault(row["candidate_id"], set()).add(row["skill"])
    assert missing and all(set(report[c]["missing"]) == skills for c, skills in missing.items())
    for name in ("learning_roadmap", "group_missing_by_area"):
        found = {}
        for row in spark.read.parquet(f"{out}/{name}").where(F.size("skills") > 0).collect():
            found.setdefault(row["candidate_id"], []).extend(row["skills"])
        assert {c: sorted(skills) for c, skills in found.items()} == {c: sorted(skills) for c, skills in missing.items()}


def test_overview_and_skill_frequency_equal_plain_counts(spark, sf001, postings):
    t = Tables(spark, sf001)
    overview = profiling.dataset_overview(current_postings(t.job_postings, ["job_id", "title"]), t.skill_catalog).first()
    assert tuple(overview) == (len(postings), len({p["title"] for p in postings}), len(brute.catalog_skills(sf001)))
    cleaned = prepare_jobs.prepared(spark, sf001)
    short = [(r["term"], r["label"]) for r in t.short_skills.orderBy("ord").collect()]
    counts = Counter(label for r in cleaned.collect() for label in {lab for term, lab in short if term in (r["cleaned_description"] or "")})
    assert sorted(map(tuple, prepare.corpus_skill_frequency(cleaned).collect())) == [(i, s, n) for i, s, n in ranked(counts.elements(), 15)]
