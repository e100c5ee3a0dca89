"""Finding, for many sets of held skills, the postings whose named skills they cover best.

Each skill has a bit map of the postings that name it, in the order of job_id. Adding up the
bit maps of the skills that someone holds, as binary numbers with one digit in each map,
counts the overlap with 64 postings at a time, so no pair of a person and a posting is ever a row.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillscope.functions.ranking import top_k
from skillscope.functions.vocab import bounded_broadcast

# Executors need numpy and pyarrow, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HOLDER_BLOCK = 20_000
POSTING_BLOCK = 1_000_000


def items(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The elements of a list column, and the row of each."""
    lists = column.combine_chunks()
    sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return lists.flatten().to_numpy(zero_copy_only=False), np.repeat(np.arange(len(lists)), sizes)


def bit_maps(named: pa.ChunkedArray) -> dict[int, np.ndarray]:
    """For each skill the rows that name it, as bits of 64-bit words."""
    skills, rows = items(named)
    order = np.argsort(skills, kind="stable")
    values, starts = np.unique(skills[order], return_index=True)
    maps = {}
    for skill, found in zip(values.tolist(), np.split(rows[order], starts[1:])):
        flags = np.zeros(-(-len(named) // 64) * 64, bool)
        flags[found] = True
        maps[skill] = np.packbits(flags, bitorder="little").view(np.uint64)
    return maps


def added(maps: list[np.ndarray]) -> list[np.ndarray]:
    """How many of the maps have each bit: the binary digits of the numbers, lowest first."""
    digits: list[np.ndarray] = []
    for n, carry in enumerate(maps, 1):
        for i, digit in enumerate(digits):
            digits[i], carry = digit ^ carry, digit & carry
        if n & (n - 1) == 0:  # only now can the numbers have one more digit
            digits.append(carry)
    return digits


def positions(bits: np.ndarray, n: int | None = None) -> np.ndarray:
    """The first ``n`` positions that are set, or all."""
    words = np.flatnonzero(bits)[:n]
    flags = np.unpackbits(bits[words].view(np.uint8), bitorder="little").reshape(-1, 64)
    word, bit = np.nonzero(flags)
    return (words[word] * 64 + bit)[:n]


def equal_to(digits: list[np.ndarray], number: int) -> np.ndarray:
    """The bits at which the digits make up ``number``."""
    return np.bitwise_and.reduce([digit if number >> i & 1 else ~digit for i, digit in enumerate(digits)])


def most_covered(maps: list[np.ndarray], n: int) -> Iterator[tuple[int, np.ndarray]]:
    """(overlap, positions) of the first ``n`` positions by overlap, the highest first, then by place."""
    digits = added(maps)
    for overlap in range(len(maps), 0, -1):
        found = positions(equal_to(digits, overlap), n)
        if len(found):
            yield overlap, found
        n -= len(found)
        if not n:
            return


def best_covered(holders: DataFrame, postings: DataFrame, top_n: int, holder_block: int = HOLDER_BLOCK,
                 posting_block: int = POSTING_BLOCK) -> DataFrame:
    """(holder, rank, job_id, overlap, n_named): for each holder the ``top_n`` postings of their role with most held skills.

    ``holders`` is (holder, role_key, held) and ``postings`` (role_key, job_id, named), where skills are arrays of distinct
    numbers. Ties go to the smaller job_id. Both sides of a role are dealt into blocks,
    and every two blocks meet in a task, so a role of any size is shared out.
    """
    def compare(people: pa.Table, jobs: pa.Table) -> pa.Table:
        jobs = jobs.sort_by("job_id")
        maps, sizes = bit_maps(jobs["named"]), jobs["named"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False)
        rows, places, overlaps = [], [], []
        for row, held in enumerate(people["held"].to_pylist()):
            for overlap, found in most_covered([maps[skill] for skill in held if skill in maps], top_n):
                rows.append(np.full(len(found), row))
                places.append(found)
                overlaps.append(np.full(len(found), overlap, np.int32))
        rows, places, overlaps = (np.concatenate(part) if part else np.zeros(0, np.int32) for part in (rows, places, overlaps))
        return pa.table({"holder": people["holder"].take(pa.array(rows)), "job_id": jobs["job_id"].take(pa.array(places)),
                         "overlap": pa.array(overlaps, pa.int32()), "n_named": pa.array(sizes[places], pa.int32())})

    def blocks(rows: DataFrame, size: int, name: str) -> DataFrame:
        return rows.groupBy("role_key").agg(F.ceil(F.count(F.lit(1)) / size).alias(name))

    sizes = bounded_broadcast(blocks(holders, holder_block, "_a").join(blocks(postings, posting_block, "_b"), "role_key"))

    def dealt(rows: DataFrame, key: str, own: str, other: str) -> DataFrame:
        every = F.explode(F.sequence(F.lit(1).cast("long"), F.col(other)))
        return rows.join(sizes, "role_key").withColumn(own, F.pmod(F.xxhash64(key), F.col(own)) + 1).withColumn(other, every)

    block = ["role_key", "_a", "_b"]
    met = dealt(holders, "holder", "_a", "_b").groupBy(*block).cogroup(dealt(postings, "job_id", "_b", "_a").groupBy(*block)).applyInArrow(
        compare, "holder long, job_id long, overlap int, n_named int")
    return top_k(met, ["holder"], [F.col("overlap").desc(), F.col("job_id").asc()], top_n)
