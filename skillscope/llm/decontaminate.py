"""Benchmark items inside documents, found even with a few edits.

An item that may differ in e characters is split into e + 1 pieces: by the
pigeonhole principle, one of them stands unchanged in every copy within that
budget. One pass over a text finds all pieces of all items, and Myers'
bit-parallel edit distance verifies the place around each hit. Short items
are found as whole words without edits: with edits, or inside longer words,
they would match by chance.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ERROR_RATE = 0.05
LEAST_CHARS = 40       # shorter items must stand unchanged and between word boundaries
BLOCK_CHARS = 2_000_000  # of items held by a worker at once
# Letters and digits of scripts that part words; Thai, Lao, Burmese, Khmer, Chinese and Japanese do not.
WORD = re.compile(r"[^\W\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
LEAK = "item_id long, start long, end long, distance long"


def normalized(text: str) -> str:
    """Lower case, line breaks and tabs as spaces; positions stay the same."""
    low = text.lower()
    if len(low) != len(text):  # a few capitals have longer lower-case forms
        low = "".join(c if len(c.lower()) > 1 else c.lower() for c in text)
    return low.replace("\n", " ").replace("\t", " ").replace("\r", " ")


def error_budget(length: int, rate: float) -> int:
    """Edits allowed in an item; at least one character is left for each piece."""
    return max(0, min(int(length * rate), length - 1))


def inside_word(text: str, at: int) -> bool:
    """Whether the characters before and after position ``at`` belong to one word."""
    return 0 < at < len(text) and bool(WORD.match(text, at - 1) and WORD.match(text, at))


def closest(pattern: str, text: str) -> tuple[int, int]:
    """(distance, end) of the substring of text closest to the pattern, the first end if several tie.

    Myers' algorithm: one column of the edit matrix as bits of two integers.
    """
    full, top = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    where: dict[str, int] = {}
    for i, c in enumerate(pattern):
        where[c] = where.get(c, 0) | 1 << i
    up, down, distance = full, 0, len(pattern)
    best = (distance, 0)
    for end, c in enumerate(text, 1):
        same = where.get(c, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        more, less = down | (full & ~(diagonal | up)), up & diagonal
        distance += bool(more & top) - bool(less & top)
        more, less = more << 1, less << 1
        up, down = (less | ~(diagonal | more)) & full, more & diagonal & full
        if distance < best[0]:
            best = (distance, end)
    return best


class ItemFinder:
    """All pieces of a block of items in one automaton."""

    def __init__(self, items: list[tuple[int, str]], rate: float):
        texts = [(item_id, normalized(text)) for item_id, text in items]
        texts = [(item_id, text if len(text) >= LEAST_CHARS else text.strip()) for item_id, text in texts]
        self.items = [(item_id, text) for item_id, text in texts if text]
        self.budgets = [error_budget(len(text), rate) if len(text) >= LEAST_CHARS else 0 for _, text in self.items]
        self.pieces = ahocorasick.Automaton()
        for n, ((_, text), errors) in enumerate(zip(self.items, self.budgets)):
            cuts = np.linspace(0, len(text), errors + 2).astype(int).tolist()
            for start, end in zip(cuts, cuts[1:]):
                self.pieces.get(text[start:end], None) or self.pieces.add_word(text[start:end], [])
                self.pieces.get(text[start:end]).append((n, end))
        if self.items:
            self.pieces.make_automaton()

    def leaks(self, text: str | None) -> Iterator[tuple[int, int, int, int]]:
        """(item_id, start, end, distance) of every place that holds an item within its budget."""
        if not text or not self.items:
            return
        text = normalized(text)
        done: dict[int, int] = {}  # by item: up to where the text has been judged
        for last, owners in self.pieces.iter(text):
            for n, piece_end in owners:
                item_id, item = self.items[n]
                errors, at = self.budgets[n], last + 1 - piece_end
                if last < done.get(n, 0):
                    continue
                if len(item) < LEAST_CHARS and (inside_word(text, at) or inside_word(text, last + 1)):
                    continue
                if at >= 0 and text.startswith(item, at):
                    done[n] = at + len(item)
                    yield item_id, at, at + len(item), 0
                    continue
                begin = max(0, at - errors)
                window = text[begin:at + len(item) + errors]
                distance, end = closest(item, window)
                if distance <= errors:
                    length = closest(item[::-1], window[:end][::-1])[1]
                    done[n] = begin + end
                    yield item_id, begin + end - length, begin + end, distance


def item_blocks(items: DataFrame, block_chars: int) -> Iterator[list[tuple[int, str]]]:
    """The items in blocks of about ``block_chars`` characters, each small enough to broadcast."""
    items = items.select("item_id", "text").where("text is not null")
    blocks = 1 + (items.agg(F.sum(F.char_length("text"))).first()[0] or 0) // block_chars
    for block in range(blocks):
        yield [tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).distinct().orderBy("item_id", "text").collect()]


def find_leaks(docs: DataFrame, items: DataFrame, rate: float = ERROR_RATE, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Every place of docs (doc_id, text) that holds an item (item_id, text): (doc_id, item_id, start, end, distance).

    An item may differ in up to ``rate`` of its characters; upper and lower case
    and kinds of white space count as equal. Items under 40 characters are found only unchanged
    and as whole words. Null and blank items, null texts and other columns are ignored.
    Repeated documents and items each give their own rows.
    """
    def found_in(block):
        def scan(batches):
            finder = ItemFinder(block, rate)
            for batch in batches:
                rows = [(doc_id, *leak) for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()) for leak in finder.leaks(text)]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["doc_id", "item_id", "start", "end", "distance"])
        return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id long, {LEAK}")

    return reduce(DataFrame.unionByName, map(found_in, item_blocks(items, block_chars)))


def without_leaks(docs: DataFrame, items: DataFrame, rate: float = ERROR_RATE, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The rows of docs, all columns kept, whose text holds no item."""
    def clean(block) -> Column:
        @F.pandas_udf("boolean")
        def free(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            finder = ItemFinder(block, rate)
            for texts in batches:
                yield pd.Series([next(finder.leaks(t), None) is None for t in texts], dtype=bool)
        return free("text")

    return reduce(DataFrame.where, map(clean, item_blocks(items, block_chars)), docs)
