"""Text column expressions shared by the jobs.

Whitespace follows Python's ``str.isspace`` (Unicode White_Space plus the
ASCII file/group/record/unit separators), so "strip" removes exactly what a
Python ``str.strip()`` would. All helpers but ``for_texts`` build JVM-side expressions.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

# Every code point for which Python's str.isspace() is true.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The same set as a body for a Java regex character class.
WHITESPACE_CLASS = "".join(f"\\x{{{ord(c):x}}}" for c in WHITESPACE)

PLACEHOLDER = "Not Specified"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove leading and trailing Unicode whitespace; null stays null."""
    return F.btrim(col_of(c), F.lit(WHITESPACE))


def for_texts(text: str | Column, change: Callable, returns: str = "string") -> Column:
    """``change`` applied to Arrow arrays of texts; it returns an array of as many results.

    Arrow searches and splits long texts several times faster than Spark's own expressions do. ``change`` must be a
    nested function: those are shipped by value, so executors need no installed package.
    """
    @arrow_udf(returns)
    def changed(texts: pa.Array) -> pa.Array:
        # Words take more room than their text, so few texts are split at a time.
        return pa.concat_arrays([change(texts.slice(start, 2500)) for start in range(0, max(len(texts), 1), 2500)])

    return changed(col_of(text))


def runs(text: Column, characters: str) -> Column:
    """The longest runs of ``characters`` (the body of a regex class), in order.

    Java finds these several times faster than it splits a text at the negated class.
    """
    return F.regexp_extract_all(text, F.lit(f"[{characters}]+"), F.lit(0))


def is_blank(c: str | Column) -> Column:
    """True for null, empty or whitespace-only text."""
    s = strip(c)
    return s.isNull() | (s == "")


def normalize_field(c: str | Column) -> Column:
    """Null becomes the placeholder, then strip, then unify the placeholder's case.

    Whitespace-only text ends as '' because filling happens before stripping.
    """
    s = strip(F.coalesce(col_of(c), F.lit(PLACEHOLDER)))
    return F.when(F.lower(s) == PLACEHOLDER.lower(), F.lit(PLACEHOLDER)).otherwise(s)


def is_placeholder(c: str | Column) -> Column:
    """True when the stripped text equals 'not specified' ignoring case."""
    return F.lower(strip(c)) == PLACEHOLDER.lower()


def regex_quote(term: str) -> str:
    """Quote a literal for a Java regex: every non-alphanumeric char is escaped."""
    return "".join(ch if ch.isalnum() else "\\" + ch for ch in term)
