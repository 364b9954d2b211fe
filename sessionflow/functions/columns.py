"""Reusable Column expressions: text cleaning, dates, safe ratios, nested lookups.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Python's str.strip() removes: ASCII controls 9-13 and
# 28-31, space, NEL, no-break space and the Unicode space separators.
WHITESPACE = (r"[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
              r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")

NOT_SET = "(not set)"

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_SECOND = 1_000_000.0

SESSION_KEY = ["user_pseudo_id", "ga_session_id"]


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces included.

    Most texts begin and end in a printable ASCII character; these skip the pattern.
    """
    text = col(c)
    plain = [F.ascii(end).between(0x21, 0x7E) for end in (text, F.right(text, F.lit(1)))]
    return F.when(plain[0] & plain[1], text).otherwise(F.regexp_replace(text, f"^{WHITESPACE}+|{WHITESPACE}+$", ""))


def non_blank(c: str | Column) -> Column:
    """The stripped text, or NULL when it is NULL or empty after stripping."""
    s = strip_ws(c)
    return F.when(s != F.lit(""), s)


def clean_label(c: str | Column) -> Column:
    """Stripped label; NULL, empty, ``nan`` and ``None`` become ``(not set)``."""
    s = strip_ws(c)
    return F.when(s.isNull() | s.isin("", "nan", "None"), F.lit(NOT_SET)).otherwise(s)


def title_words(c: str | Column) -> Column:
    """Capitalise each word, where a word starts after any non-letter.

    ``initcap`` only breaks at spaces, so a marker and a space are put after
    every non-letter first and removed again afterwards.
    """
    marked = F.regexp_replace(col(c), r"(\P{L})", "$1\u0001 ")
    return F.regexp_replace(F.initcap(marked), "\u0001 ", "")


def utc_date(micros: str | Column) -> Column:
    """UTC calendar date of epoch microseconds, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(col(micros) / F.lit(MICROS_PER_DAY)).cast("int"))


def week_start(d: str | Column) -> Column:
    """Monday on or before a date."""
    return F.trunc(col(d), "week")


def micros_to_ts(micros: str | Column) -> Column:
    return F.timestamp_micros(col(micros))


def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double; NULL when the divisor is 0 or NULL."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def positive_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den``, NULL unless the divisor is positive."""
    return F.when(col(den) > 0, col(num).cast("double") / col(den).cast("double"))


def capped_rate(num: str | Column, den: str | Column) -> Column:
    """``min(num / den, 1)``; NULL when the divisor is 0 or NULL.

    ``least`` skips NULL, so the guard on the divisor keeps a missing rate
    missing instead of turning it into 1.
    """
    r = positive_ratio(num, den)
    return F.when(r.isNotNull(), F.least(r, F.lit(1.0)))


def param_entry(key: str, params: str = "event_params") -> Column:
    """First element of ``params`` whose key is ``key``, else NULL.

    ``array_position`` over the key array is a compiled expression, so the
    lookup stays in generated code instead of running a lambda per element.
    """
    pos = F.array_position(F.col(f"{params}.key"), F.lit(key))
    return F.get(F.col(params), (pos - 1).cast("int"))


def param(key: str, slot: str) -> Column:
    """Value slot of the first ``event_params`` element with ``key``, else NULL."""
    return param_entry(key)["value"][slot]


def earliest(value: str | Column, order: str | Column = "event_timestamp") -> Column:
    """Aggregate: the non-null ``value`` with the smallest ``order``.

    Ties on ``order`` go to the smallest value, so the result is
    deterministic.
    """
    v = col(value)
    return F.min(F.when(v.isNotNull(), F.struct(col(order).alias("o"), v.alias("v"))))["v"]


def lookup(mapping: dict, key: str | Column, default=None) -> Column:
    """Map ``key`` through a literal dictionary, with a default."""
    pairs = [F.lit(x) for kv in mapping.items() for x in kv]
    found = F.try_element_at(F.create_map(*pairs), col(key))
    return found if default is None else F.coalesce(found, F.lit(default))
