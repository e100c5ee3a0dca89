"""Skill extraction from posting text and canonical names for typed skills.

Two matchers exist on purpose:

* boundary tagging (market and gap jobs): a catalog term counts when it occurs
  in the lower-cased description with no ASCII letter or digit right before or
  after it. Overlaps count ('sql server' names SQL and SQL Server); aliases are
  not used.
* substring tagging (corpus report): a short-list term counts when it occurs
  anywhere in the cleaned text, so 'java' is found inside 'javascript'.

Both are projections. Boundary tagging looks each
letter/digit token of a description up in an index of the catalog's terms, so
the exact regex runs only for the few terms that share such a token.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillscope.functions.text import col_of, for_texts, regex_quote, runs, strip
from skillscope.functions.vocab import HashIndex, catalog_skills, first_rows, literal_map, lookup
from skillscope.sources.tables import collect_vocabulary

ASCII_ALNUM_BOUNDARY = ("(?<![a-z0-9])", "(?![a-z0-9])")
ALNUM_RUN = re.compile(r"[a-z0-9]+")


def boundary_pattern(term: str) -> str:
    before, after = ASCII_ALNUM_BOUNDARY
    return before + regex_quote(term) + after


def term_tokens(term: str) -> list[str]:
    """The maximal ASCII letter/digit runs of a lower-case term."""
    return ALNUM_RUN.findall(term)


def index_token(term: str, uses: Counter) -> str | None:
    """The token that a term is looked up by: the one fewest terms have, of these the longest."""
    return min(term_tokens(term), key=lambda t: (uses[t], -len(t), t), default=None)


def named_skills(lowered: str | Column, names: list[tuple[str, str]]) -> Column:
    """The skills whose names stand in already lower-cased text as whole terms, in the order of ``names`` (name, skill).

    A name with no ASCII letter or digit on either side has each of its letter/digit runs as a whole token of
    the text. So names are indexed by one of their tokens, and only those found under a token of the text are
    tested with their boundary regex; one that is a single token needs no test. The cost follows the text and what it
    names, not the number of names. Names without any letter or digit are tested on every text.
    """
    text = col_of(lowered)
    names = [(position, name.lower(), skill) for position, (name, skill) in enumerate(names)]
    uses = Counter(t for _, name, _ in names for t in set(term_tokens(name)))
    index = HashIndex([(index_token(name, uses), position, skill, None if term_tokens(name) == [name] else boundary_pattern(name))
                       for position, name, skill in names if term_tokens(name)], "key string, position int, skill string, pattern string")
    tokens = F.array_distinct(runs(text, "a-z0-9"))
    found = F.filter(F.flatten(F.transform(tokens, index.entries)), lambda e: e["pattern"].isNull() | F.rlike(text, e["pattern"]))
    ranked = F.transform(found, lambda e: F.struct(e["position"].alias("position"), e["skill"].alias("skill")))
    marks = [F.when(text.contains(name) & text.rlike(boundary_pattern(name)), F.struct(F.lit(position).alias("position"), F.lit(skill).alias("skill")))
             for position, name, skill in names if not term_tokens(name)]
    if marks:
        ranked = F.concat(ranked, F.array_compact(F.array(*marks)))
    return F.coalesce(F.array_distinct(F.array_sort(ranked)["skill"]), F.array().cast("array<string>"))


def resume_skills(resumes: DataFrame, catalog: DataFrame, aliases: DataFrame) -> DataFrame:
    """Replace the free text column ``resume`` by ``skills``: the catalog skills that it names, in catalog order.

    A skill is named by its own name or by an alias of it, as a whole term. Aliases of
    skills outside the catalog are ignored; a null text names nothing.
    """
    terms = {skill: {skill.lower()} for skill, _ in catalog_skills(catalog)}
    for row in collect_vocabulary(aliases.select("alias", "skill"), ["alias"]):
        if row["skill"] in terms:
            terms[row["skill"]].add(row["alias"].lower())
    keep = [c for c in resumes.columns if c != "resume"]
    lowered = resumes.select(*keep, F.lower(F.coalesce("resume", F.lit(""))).alias("_text"))
    return lowered.select(*keep, named_skills("_text", [(name, skill) for skill, names in terms.items() for name in sorted(names)]).alias("skills"))


def tag_postings(postings: DataFrame, catalog: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Add ``skills`` (array in catalog order) to postings from their description."""
    keep = keep if keep is not None else [c for c in postings.columns if c != "description"]
    lowered = postings.select(*keep, F.lower(F.col("description")).alias("_dl"))
    return lowered.select(*keep, named_skills("_dl", [(skill, skill) for skill, _ in catalog_skills(catalog)]).alias("skills"))


def tag_skills_boundary(current: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per current posting: the catalog skills its description names."""
    tagged = tag_postings(current, catalog, keep=["job_id"])
    return tagged.select("job_id", "skills", F.size("skills").cast("int").alias("n_skills"))


def posting_skill_rows(current: DataFrame, catalog: DataFrame,
                       keep: list[str] | None = None) -> DataFrame:
    """Exploded tags: one row per posting and named skill."""
    keep = keep or ["job_id"]
    tagged = tag_postings(current, catalog, keep=keep)
    # explode_outer keeps the optimizer from inferring a size() filter and
    # pushing it, with the whole matcher inlined, below the projection.
    return (tagged.select(*keep, F.explode_outer("skills").alias("skill"))
            .where(F.col("skill").isNotNull()))


def term_labels(terms: list[tuple[str, str]]) -> Callable:
    """A function that gives the labels of terms found anywhere in texts, in list order.

    It takes an array of texts, their words (dictionary-encoded) and the position of each text's first word. Each part
    of a term lies inside a word, so only the different words are searched, and texts only for terms of several parts.
    """
    by_label: dict[str, list[str]] = {}
    for term, label in terms:
        by_label.setdefault(label, []).append(term)
    parts = {part for term, _ in terms for part in term.split()}

    def labels(texts: pa.Array, words: pa.DictionaryArray, first: np.ndarray) -> pa.Array:
        codes = words.indices.to_numpy()
        holding = {part: np.flatnonzero(pc.match_substring(words.dictionary, part)) for part in parts}
        wanted = np.zeros(len(words.dictionary), bool)
        for found in holding.values():
            wanted[found] = True
        at = np.flatnonzero(wanted[codes])
        rows, codes = np.searchsorted(first, at, "right") - 1, codes[at]

        def texts_with(term: str) -> np.ndarray:
            found = np.ones(len(texts), bool)
            for part in term.split():
                has_part = np.zeros(len(texts), bool)
                has_part[rows[np.isin(codes, holding[part])]] = True
                found &= has_part
            if term.split() != [term]:
                some = np.flatnonzero(found)
                found[some] = [bool(text) and term in text for text in texts.take(pa.array(some)).to_pylist()]
            return found

        named = np.zeros((len(texts), len(by_label)), bool)
        for i, names in enumerate(by_label.values()):
            for name in names:
                named[:, i] |= texts_with(name)
        row, label = np.nonzero(named)
        ends = np.searchsorted(row, np.arange(len(texts) + 1)).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(list(by_label), pa.string()).take(pa.array(label)))

    return labels


def substring_tags(cleaned: str | Column, terms: list[tuple[str, str]]) -> Column:
    """Labels of short-list terms found anywhere in the cleaned text, in list order."""
    labels = term_labels(terms)

    def tags(texts: pa.Array) -> pa.Array:
        words = pc.ascii_split_whitespace(texts.fill_null(""))
        return labels(texts, words.flatten().dictionary_encode(), words.offsets.to_numpy())

    return for_texts(cleaned, tags, "array<string>")


# ---------------------------------------------------------------- canonical names

def _compact(c: Column) -> Column:
    return F.regexp_replace(c, r"[._\-]", "")


def canonical_lookup(items: DataFrame, aliases: DataFrame, catalog: DataFrame,
                     item_col: str = "item") -> DataFrame:
    """Add ``canonical`` and ``in_catalog`` to a table of distinct typed items.

    Order of resolution: alias equal to the lower-cased stripped item, alias
    equal to that text without '.', '-' and '_', catalog skill with the same
    compacted lower-case form (lowest ordinal), else the stripped item. The
    vocabularies become hashed literals, so the lookup is one projection (no
    join, no shuffle) that takes the same time for any number of aliases.
    """
    alias_rows = collect_vocabulary(aliases.select("alias", "skill"), ["alias"])
    by_alias = literal_map([(r["alias"], r["skill"]) for r in alias_rows])
    compact_keys: dict[str, str] = {}
    for r in first_rows(catalog):
        compact_keys.setdefault(re.sub(r"[._\-]", "", r["skill"].lower()), r["skill"])
    by_compact = literal_map(sorted(compact_keys.items()))
    names = literal_map([(r["skill"], r["skill"]) for r in first_rows(catalog)])
    raw = strip(F.lower(F.col(item_col)))
    compact = _compact(raw)
    aliased = F.array_compact(F.transform(F.array(raw, compact), lambda text: lookup(by_alias, text)))
    canonical = F.coalesce(F.get(aliased, F.lit(0)), lookup(by_compact, compact), strip(F.col(item_col)))
    return (items.withColumn("canonical", canonical)
            .withColumn("in_catalog", lookup(names, F.col("canonical")).isNotNull()))


def parse_candidate_skills(candidates: DataFrame) -> DataFrame:
    """One row per kept item of each candidate's comma-separated skill list."""
    pieces = F.filter(F.transform(F.split(F.col("skills_raw"), ","), lambda p: strip(p)),
                      lambda p: p != "")
    return (candidates.select("candidate_id", F.coalesce(pieces, F.array().cast("array<string>"))
                              .alias("_items"))
            .select("candidate_id", F.posexplode("_items").alias("_pos", "skill"))
            .select("candidate_id", (F.col("_pos") + 1).cast("int").alias("position"), "skill"))


def canonicalize_skills(candidates: DataFrame, aliases: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every distinct typed item with its canonical name and catalog membership."""
    items = parse_candidate_skills(candidates).select(F.col("skill").alias("item")).distinct()
    return canonical_lookup(items, aliases, catalog).select("item", "canonical", "in_catalog")


def candidate_skill_keys(candidates: DataFrame, aliases: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct (candidate_id, key) where key is the lower-cased canonical name of a held item.

    The lookup is a projection of each item, so an item that most candidates type is no hot key.
    """
    items = parse_candidate_skills(candidates)
    return (canonical_lookup(items, aliases, catalog, "skill")
            .select("candidate_id", F.lower("canonical").alias("key")).distinct())


def catalog_keys(catalog: DataFrame, aliases: DataFrame) -> DataFrame:
    """(skill, key) for every catalog skill: its lower-cased canonical name.

    Bounded by the catalog, so it can be broadcast to key required-skill
    tables without reading those tables twice.
    """
    names = catalog.select(F.col("skill").alias("item")).distinct()
    return canonical_lookup(names, aliases, catalog).select(
        F.col("item").alias("skill"), F.lower("canonical").alias("key"))

