"""Unit cases for the column rules: whitespace, placeholders, pay parsing,
boundary and substring tagging, text cleaning, canonical names, rounding."""

import random
import re

from pyspark.sql import functions as F

from skillscope.functions.money import pay_lenient, pay_strict
from skillscope.functions.text import normalize_field, strip
from skillscope.operators.gap import percent
from skillscope.operators.prepare import TextRules, clean_text, rewrite_terms
from skillscope.operators.skills import boundary_pattern, canonical_lookup, named_skills, parse_candidate_skills, \
    substring_tags


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_strip_and_placeholder(spark):
    vals = [None, " NOT SPECIFIED ", " ", "　Data\tAnalyst\r\n", "x\x1c"]
    assert one_col(spark, vals, strip) == [None, "NOT SPECIFIED", "", "Data\tAnalyst", "x"]
    assert one_col(spark, vals, normalize_field) == [
        "Not Specified", "Not Specified", "", "Data\tAnalyst", "x"]


def test_pay_parsers(spark):
    cases = {
        "$42,000.00": (42000.0, 42000.0), "0": (0.0, 0.0), "-500": (-500.0, 500.0),
        "50k": (None, 50.0), "5d": (None, 5.0), "1e5": (100000.0, 15.0),
        "$40,000 - $50,000": (None, 4000050000.0), "$40,000.00 - $50,000.00": (None, None),
        "negotiable": (None, None), "": (None, None), "  $1,200.50 ": (1200.5, 1200.5),
        "nan": (None, None), "USD 85000": (None, 85000.0), "€48.000": (None, 48.0),
    }
    vals = list(cases)
    strict = one_col(spark, vals, pay_strict)
    lenient = one_col(spark, vals, pay_lenient)
    assert strict == [cases[v][0] for v in vals]
    assert lenient == [cases[v][1] for v in vals]


SKILLS = ["Python", "Ruby", "SQL", "SQL Server", "Ruby on Rails", "CSS", "Tailwind CSS", "C++", "C#",
          ".NET", "React", "Node.js", "JavaScript", "MySQL", "Excel", "Machine Learning", "R", "ASP.NET"]


def test_named_skills_cases(spark):
    cases = {
        "React.js and Node.js": ["React", "Node.js"],
        "ReactJS, k8s, postgres": [],
        "JavaScript, MySQL": ["JavaScript", "MySQL"],
        "SQL Server; Ruby on Rails": ["Ruby", "SQL", "SQL Server", "Ruby on Rails"],
        "Tailwind CSS": ["CSS", "Tailwind CSS"],
        "C++, C# and .NET": ["C++", "C#", ".NET"],
        "ASP.NET, C++17, REST APIs": ["ASP.NET"],
        "excellent at laws": [],
        "you excel at python_3": ["Python", "Excel"],
        "machine  learning": [],
        "R&D with r, and Rust": ["R"],
        "Développeur Python—SQL": ["Python", "SQL"],
        "": [],
    }
    df = spark.createDataFrame([(k,) for k in cases], "d string").select(F.lower("d").alias("d"))
    got = [r[0] for r in df.select(named_skills("d", [(s, s) for s in SKILLS])).collect()]
    for (text, want), have in zip(cases.items(), got):
        assert have == sorted(want, key=SKILLS.index), text


def test_thousands_of_terms_are_tagged_like_one_regex_each(spark):
    rng = random.Random(6)
    words = [f"{a}{b}" for a in ("data", "web", "c", "sql", "é", "x") for b in ("", "2", "-ops", "++", " lab", ".js", "/ci")]
    terms = list(dict.fromkeys(f"{rng.choice(words)} {rng.choice(words)}".strip() for _ in range(900)))[:500] + words + ["++", "§"]
    terms += [f"made-up term {n}" for n in range(4000)]
    texts = [" ".join(rng.choice([*words, "++", "§", "made-up term 17", "and", ","]) for _ in range(30)) for _ in range(60)] + ["", None]
    df = spark.createDataFrame(list(enumerate(texts)), "n int, d string")
    got = dict(df.select("n", named_skills("d", [(t, t) for t in terms])).collect())
    # The pattern has only constructs that both regex languages share.
    tests = [(t, re.compile(boundary_pattern(t))) for t in terms]
    for n, text in enumerate(texts):
        assert got[n] == [t for t, pattern in tests if pattern.search(text or "")], text


def test_clean_and_substring(spark):
    rules = TextRules(
        stop_words=["and", "on", "more", "the"],
        rewrites=[("reactjs", "react"), ("react.js", "react"), ("nodejs", "node.js"),
                  ("amazon web services", "aws"), ("gcp", "google cloud"), ("ms excel", "excel")],
        short_terms=[("python", "Python"), ("java", "Java"), ("javascript", "JavaScript"),
                     ("c++", "C++"), ("react", "React"), ("node.js", "Node.js"), ("aws", "AWS"),
                     ("google cloud", "Google Cloud"), ("machine learning", "Machine Learning"),
                     ("excel", "Excel"), ("power bi", "Power BI")])
    cases = {
        "ReactJS and NodeJS on GCP": ("react node.js google cloud", ["React", "Node.js", "Google Cloud"]),
        "C++ and C#": ("c c", []),
        "Excellent JavaScript; laws": ("excellent javascript laws", ["Java", "JavaScript", "AWS", "Excel"]),
        "machine and learning": ("machine learning", ["Machine Learning"]),
        "MS Excel, Power BI and more.": ("excel power bi more.", ["Excel", "Power BI"]),
        None: ("", []),
        "  ": ("", []),
    }
    df = spark.createDataFrame([(k,) for k in cases], "d string")
    out = df.select(clean_text(rewrite_terms("d", rules), rules).alias("c"))
    out = out.select("c", substring_tags("c", rules.short_terms).alias("s")).collect()
    for (text, (clean, labels)), row in zip(cases.items(), out):
        assert row["c"] == clean, text
        assert row["s"] == labels, text


def test_rewrite_needs_word_edges(spark):
    rules = TextRules([], [("reactjs", "react"), ("react.js", "react")], [])
    df = spark.createDataFrame([("preactjs reactjs_x ReactJS! react.jsx",)], "d string")
    assert df.select(rewrite_terms("d", rules)).first()[0] == "preactjs reactjs_x react! react.jsx"


def test_parse_candidate_skills(spark):
    # Made-up skill lists for the test.
    df = spark.createDataFrame([(1, " Python, ,SQL,python,"), (2, None), (3, " , "),
                                (4, "SQL; Excel, k8s\t")], "candidate_id bigint, skills_raw string")
    rows = parse_candidate_skills(df).orderBy("candidate_id", "position").collect()
    assert [(r[0], r[1], r[2]) for r in rows] == [
        (1, 1, "Python"), (1, 2, "SQL"), (1, 3, "python"), (4, 1, "SQL; Excel"), (4, 2, "k8s")]


def test_canonical_names(spark):
    aliases = spark.createDataFrame([("reactjs", "React"), ("powerbi", "Power BI"), ("sklearn", "Scikit-learn"),
                                     ("golang", "Go"), ("k8s", "Kubernetes"), ("dotnet", ".NET")],
                                    "alias string, skill string")
    catalog = spark.createDataFrame([(1, "React", "Web", "Frontend"), (2, "Power BI", "A", "Tools"),
                                     (3, "Scikit-learn", "ML", "Tools"), (4, ".NET", "S", "Backend"),
                                     (5, "Go", "L", "Backend"), (6, "Kubernetes", "C", "Cloud")],
                                    "ordinal int, skill string, category string, area string")
    items = ["ReactJS", "power-bi", "scikit_learn", "net", "golang", "machine-learning", " Cobol ", "K8S"]
    want = ["React", "Power BI", "Scikit-learn", ".NET", "Go", "machine-learning", "Cobol", "Kubernetes"]
    df = spark.createDataFrame([(i,) for i in items], "item string")
    got = dict((r["item"], r["canonical"]) for r in canonical_lookup(df, aliases, catalog).collect())
    assert [got[i] for i in items] == want
    again = spark.createDataFrame([(w,) for w in want], "item string")
    back = dict((r["item"], r["canonical"]) for r in canonical_lookup(again, aliases, catalog).collect())
    assert all(back[w] == w for w in want)


def test_percent_rounds_half_to_even(spark):
    df = spark.createDataFrame([(1, 8), (3, 8), (5, 8), (23, 40), (0, 0), (7, 7)], "a int, b int")
    got = [r[0] for r in df.select(percent(F.col("a"), F.col("b"))).collect()]
    assert got == [12, 38, 62, 57, 0, 100]
