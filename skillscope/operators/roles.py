"""Matching postings to roles by title text.

A role is a search text; a posting belongs to a role when its normalized title,
lower-cased, contains the lower-cased role literally. Roles meet the distinct
titles, which are far fewer than postings, and the (title, role) pairs are
joined back. A title containing a role contains each of the role's n-grams
(n = 3, or the role's length when shorter), so each role is probed only under
its rarest n-gram and candidates are verified with ``contains``. There is no
cross product, for one role or for every title taken as a role.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skillscope.functions.text import strip

GRAM = 3


def clean_roles(roles: DataFrame, role_col: str = "role") -> DataFrame:
    """Stripped, non-blank, distinct roles (case kept) with their lower-case key."""
    r = strip(F.col(role_col))
    return (roles.select(r.alias("role")).where(F.col("role").isNotNull() & (F.col("role") != ""))
            .distinct().withColumn("role_key", F.lower("role")))


def _grams(col: str, n: int) -> F.Column:
    """Distinct substrings of exactly ``n`` characters of a string column."""
    return F.expr(
        f"filter(transform(sequence(1, greatest(length({col}) - {n} + 1, 1)), "
        f"i -> substring({col}, i, {n})), g -> length(g) = {n})")


def _match_titles(title_keys: DataFrame, role_keys: DataFrame) -> DataFrame:
    title_grams = title_keys.select(
        "title_key",
        F.explode(F.array_distinct(F.concat(*[_grams("title_key", n) for n in range(1, GRAM + 1)])))
        .alias("gram"))
    gram_freq = title_grams.groupBy("gram").agg(F.count(F.lit(1)).alias("_freq"))
    role_grams = role_keys.select(
        "role_key",
        F.explode(F.array_distinct(
            F.when(F.length("role_key") >= GRAM, _grams("role_key", GRAM))
            .otherwise(F.array("role_key")))).alias("gram"))
    # A gram absent from every title means the role matches nothing (freq 0 wins).
    scored = role_grams.join(gram_freq, "gram", "left").fillna(0, ["_freq"])
    w = Window.partitionBy("role_key").orderBy("_freq", "gram")
    probe = (scored.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
             .select("role_key", "gram"))
    return (probe.join(title_grams, "gram")
            .where(F.col("title_key").contains(F.col("role_key")))
            .select("title_key", "role_key"))


def join_roles(df: DataFrame, roles: DataFrame, key_col: str = "title_key") -> DataFrame:
    """Pair each row of ``df`` with every role its lower-case ``key_col`` contains."""
    keys = df.select(F.col(key_col).alias("title_key")).distinct()
    pairs = _match_titles(keys, roles.select("role_key").distinct())
    mapping = pairs.join(roles.select("role", "role_key"), "role_key").select(
        F.col("title_key").alias(key_col), "role")
    return df.join(mapping, key_col).select(*df.columns, "role")


def role_postings(current: DataFrame, roles: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per role and matching current posting, with the requested posting columns."""
    cols = columns or current.columns
    keyed = current.select(*cols, F.lower("title").alias("title_key"))
    return join_roles(keyed, roles).select("role", *cols)


def match_roles(current: DataFrame, target_roles: DataFrame) -> DataFrame:
    """Every (role, posting) pair for the cleaned target roles, with the posting's title."""
    return role_postings(current, clean_roles(target_roles), ["job_id", "title"])


def filter_by_title(current: DataFrame, search: str | None) -> DataFrame:
    """Current postings whose title contains the stripped search text, ignoring case."""
    if search is None:
        return current.limit(0)
    term = search.strip().lower()
    if not term:
        return current.limit(0)
    return current.where(F.lower("title").contains(F.lit(term)))
