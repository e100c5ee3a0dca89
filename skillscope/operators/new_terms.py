"""Growing the vocabulary: terms that postings list beside known skills."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillscope.functions.text import WHITESPACE_CLASS, strip
from skillscope.functions.vocab import literal_map, lookup
from skillscope.sources.tables import collect_vocabulary

# A list ends at a colon, a line break, or the end of a sentence; its items at commas and semicolons.
LIST_END = rf"[:\r\n]|[.!?](?=[{WHITESPACE_CLASS}]|\z)"
ITEM_END = "[,;]"
LONGEST_TERM = 3
NO_AREA = ""


def compared(text: Column) -> Column:
    """Lower case, stripped, and each run of whitespace as one space."""
    return F.regexp_replace(strip(F.lower(text)), f"[{WHITESPACE_CLASS}]+", " ")


def known_areas(catalog: DataFrame, aliases: DataFrame) -> dict[str, str]:
    """Area by compared form of every catalog skill and alias; '' for aliases of skills outside the catalog.

    Where several skills share a form, the lowest ordinal counts, and catalog names go before aliases.
    """
    rows = collect_vocabulary(catalog.select("ordinal", "skill", "area", compared(F.col("skill")).alias("form")), ["ordinal"])
    areas, skills = {}, {}
    for r in rows:
        areas.setdefault(r["form"], r["area"])
        skills.setdefault(r["skill"], (r["ordinal"], r["area"]))
    named = collect_vocabulary(aliases.select("skill", compared(F.col("alias")).alias("form")))
    outside = (float("inf"), NO_AREA)
    for _, area, form in sorted((*skills.get(r["skill"], outside), r["form"]) for r in named):
        areas.setdefault(form, area)
    return areas


def new_skill_terms(current: DataFrame, catalog: DataFrame, aliases: DataFrame) -> DataFrame:
    """Unknown items of one to three words that stand directly beside a known skill in a list of a description.

    Per term: the number of postings where it stands so, and the area whose skills it stands beside in the most postings. Each posting is
    read within its row; only counts are shuffled.
    """
    areas = literal_map(sorted(known_areas(catalog, aliases).items()))

    def items(part: Column) -> Column:
        return F.filter(F.transform(F.split(part, ITEM_END), compared), lambda item: item != "")

    # One array per posting, with '' between the lists, so that neighbours never belong to different lists.
    flat = F.flatten(F.transform(F.split("description", LIST_END), lambda part: F.concat(items(part), F.array(F.lit("")))))
    marked = current.select(flat.alias("_items")).select(F.transform("_items", lambda item: F.struct(
        item.alias("term"), F.when(item != "", lookup(areas, item)).alias("area"))).alias("_items"))

    def beside(item: Column, i: Column) -> Column:
        around = F.filter(F.array(F.get("_items", i - 1), F.get("_items", i + 1)), lambda other: other["area"].isNotNull())
        new = item["area"].isNull() & (item["term"] != "") & (F.size(F.split(item["term"], " ")) <= LONGEST_TERM)
        found = F.transform(around, lambda other: F.struct(item["term"].alias("term"), other["area"].alias("area")))
        return F.when(new, found).otherwise(F.filter(found, lambda _: F.lit(False)))

    pairs = marked.select(F.array_distinct(F.flatten(F.transform("_items", beside))).alias("_pairs"))
    # A pair without an area counts the posting itself.
    once = F.array_distinct(F.transform("_pairs", lambda p: F.struct(p["term"].alias("term"), F.lit(None).cast("string").alias("area"))))
    # explode_outer, as explode would make the optimizer test the size first, with all of the above repeated for every item.
    rows = pairs.select(F.explode_outer(F.concat(once, "_pairs")).alias("_p")).where(F.col("_p").isNotNull())
    counts = rows.groupBy("_p.term", "_p.area").agg(F.count(F.lit(1)).alias("n"))
    order = F.when(F.col("area") != NO_AREA, F.struct(-F.col("n"), "area"))
    return counts.groupBy("term").agg(F.max(F.when(F.col("area").isNull(), F.col("n"))).alias("n_postings"), F.min_by("area", order).alias("area"))
