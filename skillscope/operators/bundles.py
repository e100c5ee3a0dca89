"""Sets of skills that postings often ask for together.

Only closed sets are looked for: those that no further skill joins without losing a posting. Each is grown from
one smaller closed set, by one skill and whatever else all its postings name, and only in catalog order, so every set is
found once and the exponentially many subsets of long lists are never listed. Sets of skills are bit masks,
so what all postings of a set share is one ``bit_and``, combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillscope.functions.ranking import global_row_number
from skillscope.functions.vocab import catalog_skills, literal_map, lookup
from skillscope.operators.skills import tag_postings
from skillscope.session import written

WORD_BITS = 62


def _mask(items: Column, word: int) -> Column:
    """The items (numbers from 0) that fall into this word of a bit mask."""
    first = word * WORD_BITS
    inside = F.filter(items, lambda i: (i >= first) & (i < first + WORD_BITS))
    return F.aggregate(inside, F.lit(0).cast("long"), lambda acc, i: acc.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), i - first)))


def _below(item: Column, word: int) -> Column:
    """Mask of all items of this word that come before ``item``."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.least(F.greatest(item - word * WORD_BITS, F.lit(0)), F.lit(WORD_BITS))) - 1


def _has(masks: str, item: Column) -> Column:
    word = F.get(masks, (item / WORD_BITS).cast("int"))
    return F.call_function("shiftright", word, item % WORD_BITS).bitwiseAND(F.lit(1).cast("long")) == 1


def closed_sets(sets: DataFrame, n_items: int, least: float) -> DataFrame:
    """(members, n): every closed set of items that rows with a total ``n`` of at least ``least`` hold.

    ``sets`` has ``items``, ascending numbers below ``n_items``, and ``n``. Each step reads the rows of the sets found in the step before, so
    its size is the number of these sets times the rows that hold them.
    """
    words = range(-(-n_items // WORD_BITS) or 1)
    rows = written(sets.select("items", "n", F.array(*[_mask(F.col("items"), w) for w in words]).alias("mask")), "item-sets")
    common = rows.agg(F.array(*[F.coalesce(F.bit_and(F.get("mask", F.lit(w))), F.lit(0)) for w in words]).alias("closed"), F.coalesce(F.sum("n"), F.lit(0)).alias("n"))
    levels = [written(common.where(F.col("n") >= least), "closed-sets")]
    start = common.first().closed
    rows = rows.withColumns({"closed": F.array(*[F.lit(w).cast("long") for w in start]), "last": F.lit(-1)})
    while True:
        further = F.filter("items", lambda i: (i > F.col("last")) & ~_has("closed", i))
        grown = rows.select("items", "n", "mask", "closed", F.explode(further).alias("item"))
        shared = F.array(*[F.bit_and(F.get("mask", F.lit(w))) for w in words])
        found = grown.groupBy("closed", "item").agg(F.sum("n").alias("n"), shared.alias("next")).where(F.col("n") >= least)
        # A set that also gains an earlier item is found from another one.
        for w in words:
            gained = F.get("next", F.lit(w)).bitwiseXOR(F.get("closed", F.lit(w)))
            found = found.where(gained.bitwiseAND(_below(F.col("item"), w)) == 0)
        found = written(found, "closed-sets")
        if found.isEmpty():
            break
        levels.append(found.select(F.col("next").alias("closed"), "n"))
        rows = written(grown.join(found.select("closed", "item", "next"), ["closed", "item"])
                       .select("items", "n", "mask", F.col("next").alias("closed"), F.col("item").alias("last"))
                       .where(F.element_at("items", -1) > F.col("last")), "set-rows")
    everything = levels[0]
    for level in levels[1:]:
        everything = everything.unionByName(level)
    numbers = F.array(*[F.lit(i) for i in range(n_items)]) if n_items else F.array().cast("array<int>")
    return everything.select(F.filter(numbers, lambda i: _has("closed", i)).alias("members"), "n")


def skill_bundles(current: DataFrame, catalog: DataFrame, share: float = 0.01, smallest: int = 3) -> DataFrame:
    """Closed sets of ``smallest`` or more skills that at least ``share`` of all postings name, with their lift.

    Lift compares the share of postings naming the whole set with what independent skills would give.
    """
    tagged = tag_postings(current.select("job_id", "description"), catalog, keep=["job_id"])
    sets = written(tagged.groupBy("skills").agg(F.count(F.lit(1)).alias("n")), "skill-sets")
    total = sets.agg(F.sum("n")).first()[0] or 0
    named = {r.skill: r.n for r in sets.select(F.explode("skills").alias("skill"), "n").groupBy("skill").agg(F.sum("n").alias("n")).collect()}
    frequent = [skill for skill, _ in catalog_skills(catalog) if named.get(skill, 0) and named[skill] / total >= share]
    numbers = literal_map([(skill, i) for i, skill in enumerate(frequent)] or [("", 0)])
    items = F.array_compact(F.transform("skills", lambda skill: lookup(numbers, skill)))
    numbered = sets.select(items.alias("items"), "n").groupBy("items").agg(F.sum("n").alias("n"))
    # The smallest count whose share is large enough, whatever the rounding of share times total.
    least = next(n for n in range(max(int(share * total) - 1, 1), total + 3) if n / max(total, 1) >= share or n > total)
    found = closed_sets(numbered, len(frequent), least).where(F.size("members") >= smallest)
    names = F.array(*[F.lit(skill) for skill in frequent]).cast("array<string>")
    shares = F.array(*[F.lit(named[skill] / total) for skill in frequent]).cast("array<double>")
    chance = F.aggregate("members", F.lit(1.0), lambda product, i: product * F.get(shares, i))
    bundles = found.select("members", F.transform("members", lambda i: F.get(names, i)).alias("skills"), F.col("n").alias("n_postings"),
                           (F.col("n") / F.lit(max(total, 1)) / chance).alias("lift"), (-F.col("n")).alias("_n"), (-F.size("members")).alias("_size"))
    return global_row_number(bundles, ["_n", "_size", "members"], "rank").select("rank", "skills", "n_postings", "lift")
