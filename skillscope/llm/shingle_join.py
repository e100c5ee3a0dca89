"""Exact similarity join of documents on word shingles, for grouping near copies.

Two sets that are similar enough differ in few shingles. If hashing deals all
shingles into more segments than that, at least one segment is the same in both,
so a hash of each segment's content is a key under which similar documents meet.
Segments that hold only very common shingles would bring unrelated documents together
and are left out. Documents that lose too many segments this way also index
larger segments with every one-shingle deletion, which still meet when one
shingle differs. All that meet are verified on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skillscope.llm.shingles import RATIO, mixed, shingle_set
from skillscope.llm.tables import connected_components, pieces, rows_with_ids
from skillscope.session import written

PERCENT = 75
SAMPLE_ROWS = 6000
COMMON_ROWS = 5           # of the sample that hold a common shingle
BLOCK_BYTES = 48 << 20  # of sets compared in one task
KEY_BITS = np.uint64((1 << 48) - 1)  # equal keys by chance only add candidates


def most_differences(sizes: int, percent: int) -> int:
    """How many shingles may be in one of two similar sets only, given the sum of their sizes."""
    return (100 - percent) * sizes // (100 + percent)


def segment_sums(shingles: np.ndarray, segment: np.ndarray, n: int) -> np.ndarray:
    """Sum of the hashes in each of n segments: a hash of its content in any order."""
    order = np.argsort(segment, kind="stable")
    counts = np.bincount(segment, minlength=n)
    totals = np.concatenate((np.zeros(1, np.uint64), np.cumsum(shingles[order])))
    ends = np.cumsum(counts)
    return totals[ends] - totals[ends - counts]


def salted(values: np.ndarray, band: int, kind: int, segment: np.ndarray | int = 0) -> np.ndarray:
    place = np.atleast_1d(segment).astype(np.uint64) * np.uint64(1024) + np.uint64(band * 4 + kind)
    return mixed(values + mixed(place * RATIO)) & KEY_BITS


def held(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Which values are in the sorted array ``among``."""
    if not len(among):
        return np.zeros(len(values), bool)
    return among[np.minimum(np.searchsorted(among, values), len(among) - 1)] == values


def index_keys(shingles: np.ndarray, common: np.ndarray, percent: int = PERCENT) -> Iterator[tuple[int, int, np.ndarray]]:
    """(kind, least, keys) of a set: similar sets share ``least`` keys or more of one kind of both.

    Why no pair is missed: similar sets of one size band differ in at most ``most`` shingles, so
    at least n - most of their n segments are equal. Those with a rare shingle are keys of
    both, all but the ``idle`` others. Where that leaves none for sure, both sets also index
    the large segments. One of these differs by at most one shingle and is shared up to
    one deletion, unless it is nearly empty in both; then both index each shingle.
    """
    size = len(shingles)
    if not size:
        return
    rare = ~held(shingles, common)
    partner = 100 * size // percent
    own = size.bit_length()
    for band in (own, own + 1)[:1 + (partner >= 1 << own)]:
        top = (1 << band) - 1
        worst, most = most_differences(2 * top, percent), most_differences(size + min(top, partner), percent)
        n = worst + worst // 4 + 3
        segment = ((shingles >> np.uint64(20)) % np.uint64(n)).astype(np.int64)
        useful = np.flatnonzero(np.bincount(segment[rare], minlength=n))
        idle = n - len(useful)
        yield band * 4, max(1, n - most - idle), salted(segment_sums(shingles, segment, n)[useful], band, 0, useful)
        if idle < n - most:
            continue
        n = worst // 2 + 1
        segment = ((shingles >> np.uint64(12)) % np.uint64(n)).astype(np.int64)
        counts, sums = np.bincount(segment, minlength=n), segment_sums(shingles, segment, n)
        filled, several = np.flatnonzero(counts), counts[segment] > 1
        yield band * 4 + 1, 1, np.unique(np.concatenate((salted(sums[filled], band, 1, filled), salted(sums[segment[several]] - shingles[several], band, 1, segment[several]))))
        if (counts < 2).any():
            yield band * 4 + 2, -(-percent * size // 100), salted(shingles, band, 2)


def groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the number of its group: sets connected by similarity of at least ``percent`` share one.

    Sets similar to the first need no comparison with each other. Each of the rest is
    compared with all others at once, by counting its shingles in an inverted index.
    """
    sizes = np.array([len(s) for s in sets])
    shingles, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(shingles, kind="stable")
    shingles, owner, group = shingles[order], owner[order], np.arange(len(sets))

    def join_similar_to(i: int) -> np.ndarray:
        begins, ends = np.searchsorted(shingles, sets[i], "left"), np.searchsorted(shingles, sets[i], "right")
        shared = np.bincount(np.concatenate([owner[a:b] for a, b in zip(begins.tolist(), ends.tolist())]), minlength=len(sets))
        near = 100 * shared >= percent * (sizes[i] + sizes - shared)
        joined = np.unique(group[near])
        if len(joined) > 1:
            group[np.isin(group, joined)] = joined[0]
        return near

    for i in np.flatnonzero(~join_similar_to(0)).tolist():
        join_similar_to(i)
    return group


def batched(rows: Iterator[tuple[np.ndarray, ...]], names: list[str], size: int = 200_000) -> Iterator[pa.RecordBatch]:
    """Column pieces joined to batches of about ``size`` rows."""
    waiting, n = [], 0
    for row in rows:
        waiting.append(row)
        n += len(row[0])
        if n >= size:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*waiting)], names)
            waiting, n = [], 0
    if n:
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*waiting)], names)


def texts_of(batches) -> Iterator[tuple[int, str | None]]:
    for batch in pieces(batches):
        yield from zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist())


def set_table(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, low, high): size and 128-bit digest of every document's set."""
    def digest(batches):
        for batch in pieces(batches):
            sets = [shingle_set(t) for t in batch.column("text").to_pylist()]
            low, high = ([int(s.sum() if not k else mixed(s * RATIO).sum()) - (1 << 63) for s in sets] for k in (0, 1))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(low, pa.int64()), pa.array(high, pa.int64())],
                                             ["doc_id", "n_shingles", "low", "high"])
    return docs.mapInArrow(digest, "doc_id long, n_shingles long, low long, high long")


def common_shingles(docs: DataFrame, total: int) -> np.ndarray:
    """Sorted shingles that many documents of a bounded sample hold. They steer the cost, not the result."""
    def shingles(batches):
        return batched(((shingle_set(text).view(np.int64),) for _, text in texts_of(batches)), ["shingle"])

    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < min(1.0, SAMPLE_ROWS / max(1, total)) * 1_000_000)
    counted = sample.mapInArrow(shingles, "shingle long").groupBy("shingle").count().where(F.col("count") >= COMMON_ROWS)
    return np.sort(np.array([r["shingle"] for r in counted.select("shingle").collect()], np.int64).view(np.uint64))


def links_across(grouped: DataFrame) -> DataFrame:
    """Links (a, b) that join all groups with similar documents, from the keys of documents (key, doc_id, demand, group).

    Of the keys that two similar documents share, the rarest has ``least`` - 1 others behind it in both documents.
    So under each key only those documents meet that have as many behind it, and there all groups are linked to
    the lowest: no pair of groups is ever a row.
    """
    same, own_keys, least = Window.partitionBy("key"), Window.partitionBy("doc_id", "demand"), F.floor(F.col("demand") / 1024)
    # Only keys under which several groups meet can link one group to another.
    across = grouped.select("*", F.min("group").over(same).alias("lowest"), F.max("group").over(same).alias("highest"), F.count("*").over(same).alias("uses")).where("lowest <> highest")
    ordered = across.select("key", "group", F.count("*").over(own_keys).alias("shared"), F.row_number().over(own_keys.orderBy("uses", "key")).alias("place"), least.alias("least"))
    rarest = ordered.where("place <= shared - least + 1")
    return rarest.select(F.min("group").over(same).alias("a"), F.col("group").alias("b")).where("a <> b").distinct()


def families(docs: DataFrame, common: np.ndarray, percent: int) -> DataFrame:
    """(node, component): groups of documents that hold every similar pair, before verification.

    Documents that share enough keys with the first document under these keys come
    together at once. After that, groups are linked that meet under the rarest keys of their documents.
    A passage that many documents have in common is none of these, and brings none together.
    """
    sent = docs.sparkSession.sparkContext.broadcast(common)

    def keys(batches):
        rows = ((keys.view(np.int64), np.full(len(keys), doc_id, np.int64), np.full(len(keys), least * 1024 + kind, np.int64))
                for doc_id, text in texts_of(batches) for kind, least, keys in index_keys(shingle_set(text), sent.value, percent))
        return batched(rows, ["key", "doc_id", "demand"])

    same = Window.partitionBy("key")
    met = written(docs.mapInArrow(keys, "key long, doc_id long, demand long").select(
        "key", "doc_id", "demand", F.min("doc_id").over(same).alias("first"), F.max("doc_id").over(same).alias("last")).where("first <> last").drop("last"), "keys")
    least = F.floor(F.col("demand") / 1024)
    near = met.where("doc_id <> first").groupBy("first", "doc_id", "demand").agg((F.count("*") >= least).alias("enough")).where("enough").select(F.col("first").alias("a"), F.col("doc_id").alias("b")).distinct()
    near = written(near, "near")
    group = connected_components(near)
    grouped = met.join(group, met["doc_id"] == group["node"], "left").select("key", "doc_id", "demand", F.coalesce("component", "doc_id").alias("group"))
    return connected_components(near.unionByName(links_across(grouped)))


def verified_links(docs: DataFrame, family: DataFrame, percent: int, block_bytes: int) -> DataFrame:
    """Links (a, b) that connect what is similar inside each family.

    A family too large for one task is dealt into blocks, and every two blocks are compared in a task of their own.
    """
    def shingle_sets(batches):
        for batch in pieces(batches):
            sets = [shingle_set(t).tobytes() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.binary())], ["doc_id", "shingles"])

    def compare(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_numpy()
        group = groups([np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()], percent)
        return pa.table({"a": pa.array(ids[group]), "b": pa.array(ids)}).filter(pa.array(group != np.arange(len(ids))))

    ids = written(family.select(F.col("node").alias("doc_id"), F.col("component").alias("family")), "families")
    sets = written(rows_with_ids(docs, ids.select("doc_id")).mapInArrow(shingle_sets, "doc_id long, shingles binary").where("octet_length(shingles) > 0").join(ids, "doc_id"), "sets")
    blocks = sets.groupBy("family").agg(F.ceil(2 * F.sum(F.octet_length("shingles")) / block_bytes).alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    dealt = sets.join(blocks, "family").withColumn("own", F.when(F.col("blocks") > 2, own).otherwise(0)).withColumn(
        "other", F.explode(F.when(F.col("blocks") > 2, F.array_remove(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), F.col("own"))).otherwise(F.array(F.lit(0).cast("long")))))
    return dealt.select("family", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "doc_id", "shingles").groupBy(
        "family", "low", "high").applyInArrow(compare, "a long, b long")


def join_similar(docs: DataFrame, percent: int = PERCENT, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row of docs (doc_id, text).

    Two documents link when the shared part of their shingle sets is at least ``percent``
    of the union; ``component_id`` is the smallest doc_id reachable by links. Documents without a word
    link with nothing. Rows with one doc_id count as one document with several texts;
    rows without a doc_id have no component. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    sets = written(set_table(docs), "digests")
    filled = sets.where("n_shingles > 0 and doc_id is not null")
    # Equal sets are linked to the first of them, which alone goes on.
    firsts = written(filled.groupBy("n_shingles", "low", "high").agg(F.min("doc_id").alias("first")), "firsts")
    same = filled.join(firsts, ["n_shingles", "low", "high"]).where("doc_id <> first").select(F.col("first").alias("a"), F.col("doc_id").alias("b"))
    copies = written(filled.select("doc_id").distinct().join(firsts.select(F.col("first").alias("doc_id")), "doc_id", "left_anti"), "copies")
    known = docs.where("doc_id is not null")
    unique = rows_with_ids(known, copies, "left_anti")
    family = families(unique, common_shingles(known, sets.count()), percent)
    component = connected_components(verified_links(unique, family, percent, block_bytes).unionByName(same))
    return sets.join(component, sets["doc_id"] == component["node"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def first_of_each_group(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The rows of docs, all columns kept, without those that a document of smaller doc_id is grouped with.

    Rows without a doc_id stay.
    """
    later = written(join_similar(docs, percent).where("component_id <> doc_id").select("doc_id").distinct(), "later")
    return rows_with_ids(docs, later, "left_anti").select(docs.columns)
