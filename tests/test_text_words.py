"""Words of texts, on texts made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from skillscope.functions.text import runs
from skillscope.operators.prepare import TextRules, clean_and_tag, clean_text, prepare_rows, rewrite_terms
from skillscope.operators.skills import substring_tags
from skillscope.sources.tables import POSTINGS_SCHEMA

TEXTS = ["  ReactJS and react.js, node.js! the\nEND...", "preactjs reactjs2 (reactjs)", "", None, "Été the a", "react-js \U0001f600 C++ v1.2"]


def test_cleaned_texts_keep_their_words(spark):
    # The second rule reads what the first one wrote.
    rules = TextRules(["the", "a", "and"], [("reactjs", "react"), ("react", "react library"), ("$1", "\\")], [])
    df = spark.createDataFrame(list(enumerate(TEXTS)), "i int, text string")
    got = df.select("i", clean_text(rewrite_terms("text", rules), rules).alias("cleaned"), runs(F.lower("text"), "a-z0-9").alias("runs")).orderBy("i").collect()
    assert [r["cleaned"] for r in got] == [
        "react library react library.js node.js end...", "preactjs reactjs2 react library", "", "", "t", "react library js c v1.2"]
    assert [r["runs"] for r in got][1:4] == [["preactjs", "reactjs2", "reactjs"], [], None]


def test_terms_inside_words_stay_for_letters_of_any_plane(spark):
    rules = TextRules([], [("reactjs", "react")], [])
    text = "\U00010428reactjs reactjs\U00010428 \U0001f600reactjs reactjs reactjsreactjs"
    got = spark.createDataFrame([(text,)], "text string").select(rewrite_terms("text", rules)).first()[0]
    assert got == "\U00010428reactjs reactjs\U00010428 \U0001f600react react reactjsreactjs"


def test_prepared_rows_clean_each_text_once(spark):
    rules = TextRules(["the"], [("reactjs", "react")], [("react", "React")])
    rows = prepare_rows(spark.createDataFrame([(1, None, "The ReactJS.") + (None,) * 14], POSTINGS_SCHEMA), rules)
    # Each text function in the plan runs for every row: one rewrites, one cleans and tags.
    evaluated = [line for line in rows._jdf.queryExecution().executedPlan().toString().splitlines() if "ArrowEvalPython" in line]
    assert len(evaluated) == 1 and "pythonUDF1" not in evaluated[0]
    assert tuple(rows.select("cleaned_description", "extracted_skills").first()) == ("react.", ["React"])


def test_tags_are_found_inside_and_across_words(spark):
    terms = [("power bi", "Power BI"), ("java", "Java"), ("bi", "BI"), ("aws", "Cloud"), ("azure", "Cloud")]
    texts = ["power bill", "bi power", "javascript laws azure", "", None, "power  bi", "empower bi"]
    expected = [[label for label in dict.fromkeys(label for _, label in terms) if any(t in (text or "") for t, of in terms if of == label)] for text in texts]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, text string").coalesce(1)
    assert [r[0] for r in df.sort("i").select(substring_tags("text", terms)).collect()] == expected
    # Cleaning leaves single spaces.
    tagged = df.sort("i").select(clean_and_tag(F.coalesce("text", F.lit("")), TextRules([], [], terms))["skills"]).collect()
    assert [r[0] for r in tagged] == [*expected[:5], ["Power BI", "BI"], expected[6]]
