"""Removal of long passages that an earlier document already holds, by suffix arrays.

A passage of 50 bytes holds 26 strings of 25 bytes. The one with the smallest hash
is its anchor, wherever the passage stands, so documents that share a passage share
an anchor. Under each anchor the surrounding text of all its documents meets in
one task. There a suffix array in two stages brings equal passages together: suffixes
smaller than their successor are sorted directly, all others follow from them
in one scan over the buckets of first bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skillscope.llm.shingles import RATIO, mixed
from skillscope.llm.tables import BROADCAST_IDS, rows_with_ids
from skillscope.session import written

PASSAGE = 50
ANCHOR = 25
REACH = PASSAGE - ANCHOR          # an anchor lies up to so many bytes behind its passage's start
TASK_BYTES = 1 << 20              # text sorted at once; only a larger group takes more
GROUP_ANCHORS = 60_000            # anchors under one leading document before they are dealt out
PIECE = 1 << 20
BYTE_CODES = mixed(np.arange(1, 257, dtype=np.uint64) * RATIO)
ANCHOR_BITS = np.uint64((1 << 48) - 1)  # equal anchors by chance only add candidates


def sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """pick (np.minimum or np.maximum) over every ``width`` neighbours."""
    span = 1
    while 2 * span <= width:
        values = pick(values[:-span], values[span:])
        span *= 2
    return pick(values[:len(values) - (width - span)], values[width - span:]) if width > span else values


def anchors(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(position, hash) of the anchors of all passages in a text's bytes."""
    positions, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for start in range(0, max(0, len(raw) - PASSAGE + 1), PIECE):
        codes = BYTE_CODES[raw[start:start + PIECE + PASSAGE - 1]]
        total, span = codes, 1  # sums over 1, 2, 4 ... bytes, each mixed before it is joined
        for step in (1, 2, 4, 8):
            total = total[:-step] * RATIO + (total[step:] ^ (total[step:] >> np.uint64(29)))
            span += step
        total = mixed(total[:len(total) - (ANCHOR - span)] * RATIO + total[ANCHOR - span:])
        least = sliding(total, REACH + 1, np.minimum)
        padded = np.concatenate((np.zeros(REACH, np.uint64), least, np.zeros(REACH, np.uint64)))
        at = np.flatnonzero(sliding(padded, REACH + 1, np.maximum) == total)
        positions.append(at + start)
        hashes.append(total[at] & ANCHOR_BITS)
    return np.concatenate(positions), np.concatenate(hashes)


def suffix_array(text: np.ndarray, depth: int = PASSAGE) -> np.ndarray:
    """Start of every suffix in sorted order; suffixes equal in their first ``depth`` bytes come in any order."""
    n = len(text)
    change = np.sign(np.diff(text.astype(np.int16), append=-1))
    # Within a run of equal bytes, the byte after the run decides.
    decided = np.where(change != 0, np.arange(n), n - 1)
    rising = change[np.minimum.accumulate(decided[::-1])[::-1]] > 0
    direct = np.flatnonzero(rising)
    padded = np.concatenate((text, np.zeros(depth, np.uint8)))
    heads = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, depth)[direct]).view(f"S{depth}").ravel()
    direct = direct[np.argsort(heads)]
    ends = np.cumsum(np.bincount(text[direct], minlength=256))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[text[-1]].append(np.array([n - 1]))  # the last suffix comes before all others of its byte
    result = []
    for byte in range(256):
        wave = np.concatenate(induced[byte]) if induced[byte] else direct[:0]
        bucket = [wave]
        while len(wave):  # predecessors with the same byte
            wave = wave[wave > 0] - 1
            wave = wave[(text[wave] == byte) & ~rising[wave]]
            bucket.append(wave)
        bucket.append(direct[ends[byte - 1] if byte else 0:ends[byte]])
        whole = np.concatenate(bucket)
        result.append(whole)
        before = whole[whole > 0] - 1
        before = before[(text[before] > byte) & ~rising[before]]
        before = before[np.argsort(text[before], kind="stable")]
        values, starts = np.unique(text[before], return_index=True)
        for value, part in zip(values.tolist(), np.split(before, starts[1:])):
            induced[value].append(part)
    return np.concatenate(result)


def repeated_starts(owners: np.ndarray, pieces: list[bytes]) -> np.ndarray:
    """Positions in the joined pieces where a passage starts that a piece of a smaller owner also holds."""
    text = np.frombuffer(b"".join(pieces), np.uint8)
    sizes = np.array([len(p) for p in pieces])
    ends = np.cumsum(sizes)
    piece = np.repeat(np.arange(len(pieces)), sizes)
    whole = np.arange(len(text)) + PASSAGE <= ends[piece]
    order = suffix_array(text)
    order = order[whole[order]]
    if not len(order):
        return order
    # Neighbours whose common prefix is a whole passage form a run.
    heads = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(text, PASSAGE)[order]).view(f"V{PASSAGE}").ravel()
    new = np.concatenate(([True], heads[1:] != heads[:-1]))
    owner = owners[piece[order]]
    smallest = np.minimum.reduceat(owner, np.flatnonzero(new))[np.cumsum(new) - 1]
    return np.sort(order[smallest < owner])


def character_edge(text: bytes, at: int, step: int) -> int:
    """The nearest position from ``at`` on, in steps of 1 or -1, that parts two characters of UTF-8 text."""
    while at < len(text) and text[at] & 0xC0 == 0x80:
        at += step
    return at


def joined_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of sorted spans as disjoint spans that do not touch."""
    reach = np.maximum.accumulate(ends)
    new = np.concatenate(([True], starts[1:] > reach[:-1]))
    return starts[new], reach[np.concatenate((new[1:], [True]))]


def document_regions(batches) -> Iterator[pa.RecordBatch]:
    """The text around the shared anchors of each document, one row per group and stretch."""
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            raw = (row["text"] or "").encode("utf-8", "replace")
            at, hashes = anchors(np.frombuffer(raw, np.uint8))
            known = np.array([s["anchor"] for s in row["shared"]], np.uint64)
            order = np.argsort(known)
            found = np.searchsorted(known, hashes, sorter=order)
            found = order[np.minimum(found, len(known) - 1)]
            mine = known[found] == hashes
            at, found = at[mine], found[mine]
            leads, parts = np.array([s["lead"] for s in row["shared"]])[found], np.array([s["part"] for s in row["shared"]])[found]
            for lead, part in sorted(set(zip(leads.tolist(), parts.tolist()))):
                here = at[(leads == lead) & (parts == part)]
                for start, end in zip(*joined_spans(np.maximum(0, here - REACH), np.minimum(len(raw), here + PASSAGE))):
                    rows.append((lead, part, row["doc_id"], row["version"], int(start), raw[start:end]))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["lead", "part", "doc_id", "version", "start", "piece"])


def repeated_spans(batches) -> Iterator[pa.RecordBatch]:
    """Spans that repeat smaller documents, from rows sorted by group; small groups are sorted together."""
    def spans(rows: list[tuple]) -> pa.RecordBatch:
        _, _, owners, versions, offsets, pieces = zip(*rows)
        sizes = np.array([len(p) for p in pieces])
        begins = np.cumsum(sizes) - sizes
        starts = repeated_starts(np.array(owners), pieces)
        piece = np.searchsorted(begins, starts, "right") - 1
        new = np.concatenate(([True], (np.diff(starts) > 1) | (np.diff(piece) > 0))) if len(starts) else np.zeros(0, bool)
        last = np.concatenate((new[1:], [True])) if len(starts) else new
        piece, place = piece[new], np.array(offsets)[piece] - begins[piece] + starts
        return pa.RecordBatch.from_arrays([pa.array(np.array(owners)[piece], pa.int64()), pa.array(np.array(versions)[piece], pa.int64()),
                                           pa.array(place[new], pa.int64()), pa.array(place[last] + PASSAGE, pa.int64())], ["doc_id", "version", "start", "end"])

    rows, size = [], 0
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if size >= TASK_BYTES and row[:2] != rows[-1][:2]:
                yield spans(rows)
                rows, size = [], 0
            rows.append(row)
            size += len(row[5])
    if rows:
        yield spans(rows)


def find_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, version, copy, spans) of the rows of docs (doc_id, text) that repeat smaller doc_ids.

    ``version`` is a hash of the text. ``copy`` marks a whole text that a smaller doc_id has too;
    ``spans`` lists disjoint byte spans (start, end) covered by repeated passages of 50 bytes.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("version")).where("doc_id is not null and octet_length(text) >= 50")
    texts = docs.select("doc_id", "version", F.sha2("text", 256).alias("digest"))
    firsts = texts.groupBy("digest").agg(F.min("doc_id").alias("first"))
    copies = written(texts.join(firsts, "digest").where("doc_id > first").select("doc_id", "version").distinct(), "copies")
    unique = docs.join(F.broadcast(copies) if copies.count() <= BROADCAST_IDS else copies, ["doc_id", "version"], "left_anti")

    def anchor_rows(batches):
        for batch in batches:
            ids, found = [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                found.append(np.unique(anchors(np.frombuffer(text.encode("utf-8", "replace"), np.uint8))[1]))
                ids.append(np.full(len(found[-1]), doc_id, np.int64))
                if len(ids) == 500:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).astype(np.int64)), pa.array(np.concatenate(ids))], ["anchor", "doc_id"])
                    ids, found = [], []
            if ids:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).astype(np.int64)), pa.array(np.concatenate(ids))], ["anchor", "doc_id"])

    same = Window.partitionBy("anchor")
    shared = written(unique.select("doc_id", "text").mapInArrow(anchor_rows, "anchor long, doc_id long")
                     .select("anchor", "doc_id", F.min("doc_id").over(same).alias("lead"), F.max("doc_id").over(same).alias("last"))
                     .where("lead <> last").drop("last"), "anchors")
    parts = shared.groupBy("lead").agg(F.ceil(F.count("*") / GROUP_ANCHORS).alias("parts"))
    by_doc = shared.join(parts, "lead").groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "lead", F.pmod("anchor", "parts").alias("part"))).alias("shared"))
    regions = rows_with_ids(unique, shared.select("doc_id").distinct()).join(by_doc, "doc_id").select("doc_id", "version", "text", "shared").mapInArrow(
        document_regions, "lead long, part long, doc_id long, version long, start long, piece binary")
    spans = regions.repartition("lead", "part").sortWithinPartitions("lead", "part", "doc_id", "version", "start").mapInArrow(
        repeated_spans, "doc_id long, version long, start long, end long")
    return written(spans.groupBy("doc_id", "version").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")).withColumn("copy", F.lit(False)).unionByName(
        copies.select("doc_id", "version", F.lit(None).cast("array<struct<start:bigint,end:bigint>>").alias("spans"), F.lit(True).alias("copy"))), "repeats")


def without_repeats(docs: DataFrame, whole_characters: bool = False) -> DataFrame:
    """(row, n_bytes, n_removed, n_spans, kept) of every row of docs, which has doc_id and text.

    Removed is each byte covered by a 50-byte passage that also starts in a document
    with a smaller doc_id, judged on the texts as given; ``kept`` holds the other bytes. With
    ``whole_characters``, a character is kept if any of its bytes is. ``row`` is the given row with
    all its columns. Null texts are empty. Rows without a doc_id lose nothing and take nothing from others.
    """
    repeats = find_repeats(docs)
    raw = F.coalesce("text", F.lit("")).cast("binary")
    docs = docs.select(F.struct("*").alias("row"), "doc_id", raw.alias("raw"), F.xxhash64("text").alias("version"))

    @F.pandas_udf("kept binary, n_spans long")
    def cut(raws: pd.Series, cuts: pd.Series) -> pd.DataFrame:
        rows = []
        for text, bounds in zip(raws, cuts):
            starts, ends = joined_spans(np.array(bounds[::2]), np.array(bounds[1::2]))
            if whole_characters:
                starts = np.array([character_edge(text, at, 1) for at in starts.tolist()])
                ends = np.array([character_edge(text, at, -1) for at in ends.tolist()])
            rows.append((b"".join(text[a:b] for a, b in zip([0, *ends.tolist()], [*starts.tolist(), len(text)])), len(starts)))
        return pd.DataFrame(rows, columns=["kept", "n_spans"])

    keys = ["doc_id", "version"]
    ids = repeats.select(*keys)
    ids = F.broadcast(ids) if repeats.count() <= BROADCAST_IDS else ids
    size = F.octet_length("raw").cast("long")
    bounds = F.when(F.col("copy"), F.array(F.lit(0).cast("long"), size)).otherwise(F.flatten(F.transform("spans", lambda s: F.array(s["start"], s["end"]))))
    # Only texts that lose something meet their spans.
    changed = docs.join(ids, keys, "left_semi").join(repeats, keys).select("row", size.alias("n_bytes"), cut("raw", bounds).alias("cut"))
    zero = F.lit(0).cast("long")
    whole = docs.join(ids, keys, "left_anti").select("row", size.alias("n_bytes"), zero.alias("n_removed"), zero.alias("n_spans"), F.col("raw").alias("kept"))
    return changed.select("row", "n_bytes", (F.col("n_bytes") - F.octet_length("cut.kept")).alias("n_removed"), "cut.n_spans", "cut.kept").unionByName(whole)
