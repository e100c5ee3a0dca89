"""The two pay parsers.

``pay_strict`` is the cleaning parser: drop '$' and ',', and the rest must be a
decimal number (sign, fraction and exponent allowed) or the value is null.
``pay_lenient`` is the display parser: keep only digits and dots and read what
is left, so '50k' is 50 and '-500' is 500. Both return doubles and never throw
under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skillscope.functions.text import col_of, strip

STRICT_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
PLAIN_DECIMAL = r"^(\d+\.?\d*|\.\d+)$"


def pay_strict(c: str | Column) -> Column:
    s = strip(F.translate(col_of(c), "$,", ""))
    return F.when(s.rlike(STRICT_NUMBER), s.try_cast("double"))


def pay_lenient(c: str | Column) -> Column:
    value = col_of(c)
    s = F.regexp_replace(value.cast("string"), r"[^0-9.]", "")
    # Pay that is a number already stays as it is.
    return F.when(F.typeof(value) != "string", value.try_cast("double")).when(s.rlike(PLAIN_DECIMAL), s.try_cast("double"))
