"""Cleaning the raw feed into the prepared postings table.

Order of steps: drop exact repeats (all 17 columns, null equal to null), strip
text columns, parse pay strictly, fill gaps, then add the cleaned description
and its short-list skill tags. Only the repeat removal shuffles; every other
step is a projection in the same stage.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skillscope.functions.money import pay_strict
from skillscope.functions.text import PLACEHOLDER, col_of, for_texts, strip
from skillscope.functions.vocab import rewrite_rules, short_list, stop_word_list
from skillscope.operators.skills import term_labels
from skillscope.sources.tables import POSTING_COLUMNS

TRIMMED = ["title", "description", "pay_period", "work_type", "job_location", "level",
           "job_domain", "compensation"]
PREPARED_COLUMNS = POSTING_COLUMNS + ["cleaned_description", "extracted_skills"]


class TextRules:
    """The vocabularies of the text jobs, read once on the driver."""

    def __init__(self, stop_words: list[str], rewrites: list[tuple[str, str]],
                 short_terms: list[tuple[str, str]]):
        self.stop_words = stop_words
        self.rewrites = rewrites
        self.short_terms = short_terms

    @classmethod
    def from_tables(cls, stop_words: DataFrame | None = None, term_rewrites: DataFrame | None = None,
                    short_skills: DataFrame | None = None) -> "TextRules":
        return cls(stop_word_list(stop_words) if stop_words is not None else [],
                   rewrite_rules(term_rewrites) if term_rewrites is not None else [],
                   short_list(short_skills) if short_skills is not None else [])


def rewrite_terms(text: str | Column, rules: TextRules) -> Column:
    """Lower-case and apply each whole-word rewrite in order; null gives ''."""
    # No letter, digit or underscore stands right before or after a rewritten term. The term comes first in its pattern, so
    # that the search jumps from one occurrence to the next.
    patterns = [(term, re.compile(rf"{re.escape(term)}(?<!\w{re.escape(term)})(?!\w)"), replacement.replace("\\", r"\\"))
                for term, replacement in rules.rewrites]

    # One search for many terms finds the texts to rewrite: without any of the terms, a text stays as it is.
    searches = ["|".join(re.escape(term) for term, _, _ in patterns[i:i + 100]) for i in range(0, len(patterns), 100)]

    def rewritten(lowered: str) -> str:
        for term, pattern, replacement in patterns:
            if term in lowered:
                lowered = pattern.sub(replacement, lowered)
        return lowered

    def rewritten_texts(texts: pa.Array) -> pa.Array:
        found = pa.array(np.zeros(len(texts), bool))
        for search in searches:
            found = pc.or_(found, pc.match_substring_regex(texts, search))
        return pc.replace_with_mask(texts, found, pa.array([rewritten(t) for t in texts.filter(found).to_pylist()], texts.type))

    return for_texts(F.lower(F.coalesce(col_of(text), F.lit(""))), rewritten_texts)


def clean_and_tag(rewritten: str | Column, rules: TextRules) -> Column:
    """A struct of the ``cleaned`` text (see ``clean_text``) and its ``skills`` (see ``substring_tags``), from one pass over its words."""
    kept = b"abcdefghijklmnopqrstuvwxyz0123456789."
    spaced = bytes(c if c in kept else 32 for c in range(256))
    # Spaces at the ends of a text leave an empty word there.
    dropped = pa.array(["", *rules.stop_words], pa.string())
    labels = term_labels(rules.short_terms)

    def cleaned_and_tagged(texts: pa.Array) -> pa.Array:
        # What is not kept becomes a space, so the words are the runs of kept characters.
        _, bounds, data = texts.buffers()
        text = pa.py_buffer((data.to_pybytes() if data else b"").translate(spaced))
        split = pc.ascii_split_whitespace(pa.Array.from_buffers(texts.type, len(texts), [None, bounds, text], offset=texts.offset))
        words = split.flatten()
        encoded = words.dictionary_encode()
        stays = ~pc.is_in(encoded.dictionary, value_set=dropped).to_numpy(zero_copy_only=False)
        stay = stays[encoded.indices.to_numpy()]
        first = np.concatenate([[0], np.cumsum(stay)])[split.offsets.to_numpy()].astype(np.int32)
        stay = pa.array(stay)
        cleaned = pc.binary_join(pa.ListArray.from_arrays(pa.array(first), words.filter(stay)), " ")
        return pa.StructArray.from_arrays([cleaned, labels(cleaned, encoded.filter(stay), first)], ["cleaned", "skills"])

    return for_texts(rewritten, cleaned_and_tagged, "cleaned string, skills array<string>")


def clean_text(rewritten: str | Column, rules: TextRules) -> Column:
    """Keep a-z, 0-9, '.' and whitespace; drop stop words; single spaces."""
    return clean_and_tag(rewritten, rules)["cleaned"]


def drop_exact_repeats(feed: DataFrame) -> DataFrame:
    """Keep one row of each group equal in all 17 columns (null equal to null)."""
    return feed.select(*POSTING_COLUMNS).dropDuplicates()


def prepare_postings(feed: DataFrame, rules: TextRules) -> DataFrame:
    """The cleaned postings table: 17 typed columns plus cleaned text and its tags."""
    return prepare_rows(drop_exact_repeats(feed), rules)


def prepare_rows(rows: DataFrame, rules: TextRules) -> DataFrame:
    """Clean rows one by one (no de-duplication): trim, parse pay, fill, add text columns."""
    exprs = []
    for c in POSTING_COLUMNS:
        if c == "compensation":
            exprs.append(pay_strict(strip(c)).alias(c))
        elif c in ("level", "job_domain"):
            exprs.append(F.coalesce(strip(c), F.lit(PLACEHOLDER)).alias(c))
        elif c == "ben_pack_id":
            exprs.append(F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c))
        elif c in TRIMMED:
            exprs.append(strip(c).alias(c))
        else:
            exprs.append(F.col(c))
    trimmed = rows.select(*exprs)
    # Both columns name the same expression, which Spark evaluates once.
    text = clean_and_tag(rewrite_terms("description", rules), rules)
    return trimmed.select("*", text["cleaned"].alias("cleaned_description"), text["skills"].alias("extracted_skills"))


def distinct_descriptions(feed: DataFrame) -> DataFrame:
    """One row per distinct stripped description (null is one value)."""
    return feed.select(strip("description").alias("description")).distinct()


def rewrite_term_variants(feed: DataFrame, rules: TextRules) -> DataFrame:
    d = distinct_descriptions(feed)
    return d.select("description", rewrite_terms("description", rules).alias("rewritten"))


def clean_descriptions(feed: DataFrame, rules: TextRules) -> DataFrame:
    d = distinct_descriptions(feed)
    return d.select("description", clean_text(rewrite_terms("description", rules), rules).alias("cleaned"))


def tag_skills_substring(feed: DataFrame, rules: TextRules) -> DataFrame:
    d = distinct_descriptions(feed)
    return d.select("description", clean_and_tag(rewrite_terms("description", rules), rules)["skills"].alias("skills"))


def corpus_skill_frequency(prepared: DataFrame, top_n: int = 15) -> DataFrame:
    """The ``top_n`` short-list labels found in the most prepared rows."""
    counts = (prepared.select(F.explode_outer(F.array_distinct("extracted_skills")).alias("skill"))
              .where(F.col("skill").isNotNull())
              .groupBy("skill").agg(F.count(F.lit(1)).alias("frequency")))
    ranked = counts.orderBy(F.col("frequency").desc(), F.col("skill").asc()).limit(top_n)
    # At most top_n rows remain, so numbering them in one window is cheap.
    order = Window.orderBy(F.col("frequency").desc(), F.col("skill").asc())
    return ranked.select(F.row_number().over(order).cast("int").alias("rank"), "skill", "frequency")
