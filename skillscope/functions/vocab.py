"""Small configuration tables: size checks and driver-side copies.

Vocabularies (skill catalog, aliases, stop words, rewrites, short list) are
fixed-size configuration. They are joined with ``broadcast`` or turned into
literal expressions only after a row-count check, so a large table is never
shipped to every task.
"""

from __future__ import annotations

import json
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillscope.sources.tables import VOCABULARY_LIMIT, bounded_count, collect_vocabulary


def bounded_broadcast(df: DataFrame, limit: int = VOCABULARY_LIMIT) -> DataFrame:
    """Ask for a broadcast of a table of at most ``limit`` rows; a larger one is joined by a shuffle."""
    return F.broadcast(df) if bounded_count(df, limit) <= limit else df


def catalog_skills(catalog: DataFrame) -> list[tuple[str, int]]:
    """Distinct catalog skills with their lowest ordinal, in ordinal order."""
    rows = collect_vocabulary(
        catalog.groupBy("skill").agg(F.min("ordinal").alias("ordinal")), ["ordinal", "skill"])
    return [(r["skill"], r["ordinal"]) for r in rows]


def catalog_first_rows(catalog: DataFrame) -> DataFrame:
    """One catalog row per skill: the one with the lowest ordinal."""
    first = catalog.groupBy("skill").agg(F.min("ordinal").alias("ordinal"))
    return catalog.join(first, ["skill", "ordinal"]).select("ordinal", "skill", "category", "area")


def stop_word_list(stop_words: DataFrame) -> list[str]:
    return [r["word"] for r in collect_vocabulary(stop_words, ["word"])]


def rewrite_rules(term_rewrites: DataFrame) -> list[tuple[str, str]]:
    return [(r["term"], r["replacement"]) for r in collect_vocabulary(term_rewrites, ["ord"])]


def short_list(short_skills: DataFrame) -> list[tuple[str, str]]:
    return [(r["term"], r["label"]) for r in collect_vocabulary(short_skills, ["ord"])]


def first_rows(catalog: DataFrame) -> list:
    """Each skill's catalog row with the lowest ordinal, in ordinal order (driver copy)."""
    rows = collect_vocabulary(catalog.select("ordinal", "skill", "category", "area"), ["ordinal"])
    seen, out = set(), []
    for r in rows:
        if r["skill"] not in seen:
            seen.add(r["skill"])
            out.append(r)
    return out


class HashIndex:
    """Entries of a vocabulary as one literal, from which expressions take those of a key.

    The literal is a list of buckets, and a key's hash names its bucket, so a lookup costs the
    same for a hundred entries as for a hundred thousand, without a join. (A map literal is
    searched from its start for every row.)
    """

    def __init__(self, entries: list[tuple], fields: str):
        """``fields`` declares the entries, ``key string`` first."""
        names = [f.split()[0] for f in fields.split(", ")]
        self.size = 1 << len(entries).bit_length()
        buckets: list[list[dict]] = [[] for _ in range(self.size)]
        for entry in entries:
            buckets[crc32(entry[0].encode()) % self.size].append(dict(zip(names, entry)))
        self.buckets = F.from_json(F.lit(json.dumps(buckets)), f"array<array<struct<{fields.replace(' ', ':').replace(',:', ',')}>>>")

    def entries(self, key: Column) -> Column:
        """The entries with this key, as an array."""
        bucket = F.get(self.buckets, (F.crc32(key.cast("binary")) % self.size).cast("int"))
        return F.filter(bucket, lambda entry: entry["key"] == key)


def literal_map(pairs: list[tuple]) -> HashIndex:
    """Text keys with values of one type, for ``lookup``. Of several values for a key, the first counts."""
    kind = {int: "bigint" if any(abs(v) >= 1 << 31 for _, v in pairs if isinstance(v, int)) else "int", float: "double"}.get(
        type(pairs[0][1]) if pairs else str, "string")
    return HashIndex(pairs, f"key string, value {kind}")


def lookup(mapping: HashIndex, key: Column) -> Column:
    """The key's value, or null."""
    return F.get(mapping.entries(key), F.lit(0))["value"]
