"""Profiles, preparation, CSV round trips, the store, analyses and graphs."""

import itertools
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import brute
from skillscope.functions.ranking import global_row_number
from skillscope.operators import analysis, duplicates, graph, prepare, profiling
from skillscope.operators.postings import current_postings
from skillscope.operators.skills import tag_skills_boundary
from skillscope.sources.csv_files import read_csv_folder, write_csv_folder
from skillscope.sources.current_store import CurrentStore
from skillscope.sources.tables import POSTINGS_DDL, Tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark, data_root):
    d = f"{data_root}/{request.param}"
    t = Tables(spark, d)
    return d, t, current_postings(t.job_postings)


def test_duplicates_and_missing(case):
    d, t, _ = case
    jp = brute.table(d, "job_postings")
    keys = [tuple(None if brute.isnull(v) else v for v in row) for row in jp.itertuples(index=False)]
    dup = len(keys) - len(set(keys))
    r = profiling.duplicate_row_count(t.job_postings).first()
    assert (r["n_rows"], r["duplicate_rows"], r["distinct_rows"]) == (len(keys), dup, len(set(keys)))
    assert prepare.drop_exact_repeats(t.job_postings).count() == len(set(keys))
    rep = {r["column_name"]: r for r in profiling.missing_value_report(t.job_postings).collect()}
    for c in jp.columns:
        n = int(jp[c].isna().sum())
        if n == 0:
            assert c not in rep
        else:
            assert rep[c]["missing"] == n
            assert rep[c]["percent"] == round(n / len(jp) * 100 * 100) / 100
    ranks = sorted(r["rank"] for r in rep.values())
    assert ranks == list(range(1, len(rep) + 1))


def test_profile_numeric(case):
    d, t, _ = case
    jp = brute.table(d, "job_postings")
    got = {r["column_name"]: r for r in profiling.profile_numeric(t.job_postings).collect()}
    assert set(got) == {"job_id", "applies", "remote_allowed", "views", "sponsored", "company_id", "ben_pack_id"}
    for c, r in got.items():
        v = jp[c].dropna().astype(float).to_numpy()
        assert r["n"] == len(v)
        if len(v):
            assert r["mean"] == pytest.approx(v.mean())
            assert r["p25"] == pytest.approx(np.quantile(v, 0.25))
            assert r["p50"] == pytest.approx(np.quantile(v, 0.5))
            assert r["max"] == v.max()
        if len(v) >= 2:
            assert r["std"] == pytest.approx(v.std(ddof=1))


def test_csv_round_trip_with_odd_rows(spark, tmp_path):
    # Made-up rows with quotes, separators, line breaks, padding and tokens.
    rows = [(1, ' "quoted", title ', "line one\r\nline two, \"x\"", None, "\tFull-time ", "NA"),
            (2, "", "   ", "YEARLY", "null", "#N/A"),
            (3, "Développeur — C++", "a\nb\n\nc", "HOURLY", "Contract", "$1,200.00")]
    df = spark.createDataFrame(rows, "job_id bigint, title string, description string, "
                                     "pay_period string, work_type string, compensation string")
    full = df.select(*[F.col(c) if c in df.columns else F.lit(None).alias(c)
                       for c in ["job_id", "title", "description", "pay_period", "work_type"]],
                     F.lit(None).cast("string").alias("job_location"), F.lit(2.0).alias("applies"),
                     F.lit(None).cast("double").alias("remote_allowed"), F.lit(5.0).alias("views"),
                     F.lit("Entry level").alias("level"), F.lit(0.0).alias("sponsored"), "compensation",
                     F.lit("Technology").alias("job_domain"), F.lit(7).cast("bigint").alias("company_id"),
                     F.lit(None).cast("bigint").alias("ben_pack_id"),
                     F.lit("2026-03-01 10:11:12.123456").cast("timestamp_ntz").alias("listed_at"),
                     F.lit("2026-03-02 00:00:00.000001").cast("timestamp_ntz").alias("scraped_at"))
    out = str(tmp_path / "csv")
    write_csv_folder(full, out)
    back = {r["job_id"]: r for r in read_csv_folder(spark, out, POSTINGS_DDL).collect()}
    assert back[1]["title"] == ' "quoted", title '
    assert back[1]["description"] == "line one\r\nline two, \"x\""
    assert back[1]["compensation"] is None
    assert back[2]["title"] is None and back[2]["description"] == "   "
    assert back[2]["work_type"] is None and back[2]["compensation"] is None
    assert back[3]["description"] == "a\nb\n\nc" and back[3]["compensation"] == "$1,200.00"
    assert back[3]["work_type"] == "Contract" and back[1]["work_type"] == "\tFull-time "
    assert str(back[3]["listed_at"]) == "2026-03-01 10:11:12.123456"


def test_store_merge_is_order_free_and_idempotent(spark, case, tmp_path):
    d, t, cur = case
    jp = t.job_postings
    parts = jp.randomSplit([0.3, 0.3, 0.4], seed=3)
    a = CurrentStore(spark, str(tmp_path / "a"))
    for p in parts:
        a.merge(p)
    b = CurrentStore(spark, str(tmp_path / "b"))
    for p in [parts[2], parts[0], parts[2], parts[1], parts[0]]:
        b.merge(p)
    want = sorted(map(tuple, cur.collect()))
    assert sorted(map(tuple, a.current().collect())) == want
    assert sorted(map(tuple, b.current().collect())) == want


def test_cooccurrence_and_graphs(spark, case):
    d, t, cur = case
    tagged = [r["skills"] for r in tag_skills_boundary(cur, t.skill_catalog).collect()]
    single, pair = {}, {}
    for tg in tagged:
        for s in tg:
            single[s] = single.get(s, 0) + 1
        for a, b in itertools.combinations(tg, 2):
            pair[(a, b)] = pair.get((a, b), 0) + 1
    co = {(r["skill_a"], r["skill_b"]): r for r in analysis.skill_cooccurrence(cur, t.skill_catalog).collect()}
    assert set(co) == set(pair)
    for k, r in co.items():
        assert r["n_both"] == pair[k] and r["n_a"] == single[k[0]] and r["n_b"] == single[k[1]]
    # Connected components with union-find.
    nodes = sorted(single, key=dict(brute.catalog_skills(d)).get)
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    order = dict(brute.catalog_skills(d))
    for (a, b), r in co.items():
        if r["jaccard"] >= 0.2:
            ra, rb = find(a), find(b)
            if ra != rb:
                lo, hi = sorted([ra, rb], key=order.get)
                parent[hi] = lo
    got = {r["skill"]: r["cluster"] for r in graph.skill_clusters(cur, t.skill_catalog).collect()}
    assert got == {n: find(n) for n in nodes}
    # PageRank by power iteration in numpy.
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for (a, b), c in pair.items():
        w[idx[a], idx[b]] += c
        w[idx[b], idx[a]] += c
    out = w.sum(axis=1)
    g = np.where(out[:, None] > 0, w / np.where(out[:, None] > 0, out[:, None], 1), 1.0 / n)
    g = 0.15 / n + 0.85 * g
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        r = r @ g
    ranks = {x["skill"]: x for x in graph.skill_rank(cur, t.skill_catalog).collect()}
    for s in nodes:
        assert ranks[s]["score"] == pytest.approx(r[idx[s]], rel=1e-6)
    assert sorted(x["rank"] for x in ranks.values()) == list(range(1, n + 1))


def test_near_duplicates_against_exact_jaccard(spark, case):
    d, t, cur = case
    rows = [(r["job_id"], r["description"]) for r in cur.select("job_id", "description").collect()]
    ws = re.compile("[" + re.escape(brute.WS) + "]+")

    def shingles(text):
        w = [x for x in ws.split(text.lower()) if x]
        return {" ".join(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else None
    sets = {j: shingles(x) for j, x in rows}
    sets = {j: s for j, s in sets.items() if s}
    got = {(r[0], r[1]): r[2] for r in duplicates.near_duplicate_postings(cur).collect()}
    ids = sorted(sets)
    want_08, all_07 = set(), {}
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            inter = len(sets[a] & sets[b])
            if inter == 0:
                continue
            jac = inter / len(sets[a] | sets[b])
            if jac >= 0.7:
                all_07[(a, b)] = jac
            if jac >= 0.8:
                want_08.add((a, b))
    assert set(got) <= set(all_07)
    assert len(want_08 & set(got)) >= 0.9 * len(want_08)
    for k, v in got.items():
        assert abs(v - all_07[k]) <= 0.1


def test_global_row_number(spark):
    df = spark.createDataFrame([(f"t{i % 37:03d}", i) for i in range(500)], "t string, v int")
    ranked = global_row_number(df.repartition(7), ["t", "v"], "pos").collect()
    got = sorted((r["pos"], r["t"], r["v"]) for r in ranked)
    want = [(i + 1, t, v) for i, (t, v) in enumerate(sorted((r["t"], r["v"]) for r in df.collect()))]
    assert got == want


def test_profile_columns_and_exact_duplicates(spark, case):
    d, t, cur = case
    jp = brute.table(d, "job_postings")
    prof = {r["column_name"]: r for r in profiling.profile_columns(t.job_postings, "raw").collect()}
    assert [prof[c]["position"] for c in jp.columns] == list(range(1, 18))
    for c in jp.columns:
        assert prof[c]["non_null"] == int(jp[c].notna().sum()) and prof[c]["n_rows"] == len(jp)
    assert prof["listed_at"]["data_type"] == "timestamp" and prof["views"]["data_type"] == "double"
    groups = {}
    for r in cur.select("job_id", "description", "company_id").collect():
        if r["description"] not in ("", "Not Specified"):
            groups.setdefault(r["description"], []).append(r)
    want = {min(x["job_id"] for x in g): (len(g), len({x["company_id"] for x in g} - {None}))
            for g in groups.values() if len(g) >= 2}
    got = {r["group_job_id"]: (r["n_postings"], r["n_companies"])
           for r in duplicates.duplicate_descriptions(cur).collect()}
    assert got == want


def test_skill_demand_trend(case):
    d, t, cur = case
    sk = brute.catalog_skills(d)
    posts = brute.current_postings(d)
    month_n, counts = {}, {}
    for p in posts:
        m = p["listed_at"].strftime("%Y-%m")
        month_n[m] = month_n.get(m, 0) + 1
        for s in brute.tags(p["description"], sk):
            counts[(m, s)] = counts.get((m, s), 0) + 1
    months = sorted(month_n)
    named = {s for _, s in counts}
    want = {}
    for s in named:
        prev = None
        for m in months:
            share = counts.get((m, s), 0) / month_n[m]
            want[(m, s)] = (counts.get((m, s), 0), share, prev, None if prev is None else share - prev)
            prev = share
    got = {(r["month"], r["skill"]): (r["n_postings"], r["share"], r["previous_share"], r["change"])
           for r in analysis.skill_demand_trend(cur, t.skill_catalog).collect()}
    assert set(got) == set(want)
    for k, (n, share, prev, change) in want.items():
        g = got[k]
        assert g[0] == n and g[1] == pytest.approx(share)
        assert (g[2] is None) == (prev is None) and (prev is None or g[2] == pytest.approx(prev))
        assert (g[3] is None) == (change is None) and (change is None or g[3] == pytest.approx(change))


def test_export_reads_back_prepared_rows(spark, sf001):
    from skillscope.plans import prepare_jobs
    prepared = prepare_jobs.prepared(spark, sf001)
    back = prepare_jobs.export_postings_csv(spark, sf001)
    assert back.columns == prepared.columns
    strings = [f.name for f in prepared.schema.fields if f.dataType.simpleString() == "string"]
    expected = prepared.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) if c in strings else F.col(c)
                                 for c in prepared.columns])
    assert expected.exceptAll(back).count() == 0 and back.exceptAll(expected).count() == 0
    assert back.count() == prepared.count() > 0


def test_text_pipeline_brute_force(spark, case):
    d, t, _ = case
    from skillscope.plans import prepare_jobs
    rewrites = brute.table(d, "term_rewrites").sort_values("ord")
    stop = set(brute.table(d, "stop_words").word)
    short = brute.table(d, "short_skills").sort_values("ord")

    def clean(text):
        s = "" if brute.isnull(text) else text.lower()
        for term, rep in zip(rewrites.term, rewrites.replacement):
            s = re.sub(r"(?<!\w)" + re.escape(term) + r"(?!\w)", lambda m, r=rep: r, s)
        rewritten = s
        s = re.sub(r"[^a-z0-9.\s]", " ", s)
        cleaned = " ".join(w for w in s.split() if w not in stop)
        labels = [lab for term, lab in zip(short.term, short.label) if term in cleaned]
        return rewritten, cleaned, labels

    want = {}
    for text in brute.table(d, "job_postings").description:
        key = None if brute.isnull(text) else text.strip(brute.WS)
        want[key] = clean(key)
    got_rw = {r["description"]: r["rewritten"] for r in prepare_jobs.rewrite_term_variants(spark, d).collect()}
    got_cl = {r["description"]: r["cleaned"] for r in prepare_jobs.clean_descriptions(spark, d).collect()}
    got_tg = {r["description"]: r["skills"] for r in prepare_jobs.tag_skills_substring(spark, d).collect()}
    assert set(got_rw) == set(want) == set(got_cl) == set(got_tg)
    for k, (rw, cl, tg) in want.items():
        assert got_rw[k] == rw and got_cl[k] == cl and got_tg[k] == tg, k
