"""Reusable column expressions.

Everything here is built from ``pyspark.sql.functions`` so it stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outer whitespace: ASCII whitespace plus the Unicode space separators and
# line/paragraph separators (no-break, ideographic and the like).  The
# pattern is valid both in Java regular expressions and in RE2.
WS_CLASS = (
    r"[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)
_OUTER_WS = rf"\A{WS_CLASS}+|{WS_CLASS}+\z"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove all outer whitespace, Unicode spaces included; inner text stays."""
    return F.regexp_replace(_c(c), _OUTER_WS, "")


def normalize_name(c) -> Column:
    """Task names compare lower-cased and stripped of outer whitespace."""
    return strip_ws(F.lower(_c(c)))


def parse_tags(c) -> Column:
    """Comma-joined text -> array: split, strip each entry, drop empties; null -> []."""
    parts = F.split(F.coalesce(_c(c), F.lit("")), ",")
    return F.filter(F.transform(parts, strip_ws), lambda t: F.length(t) > 0)


def r1(c) -> Column:
    """Round to one decimal, ties to even on the tenth."""
    return F.rint(_c(c) * 10.0) / 10.0


def pct(num, den) -> Column:
    """num / den x 100 as a double; null when den is 0."""
    return F.try_divide(_c(num).cast("double"), _c(den).cast("double")) * 100.0


def clip(c, lo, hi) -> Column:
    """Clamp to [lo, hi]; null stays null (least/greatest would skip nulls)."""
    c = _c(c)
    return F.when(c < lo, F.lit(lo)).when(c > hi, F.lit(hi)).otherwise(c)


def argmax_key(key, value) -> Column:
    """Aggregate: the key with the largest value, smallest key on ties."""
    return F.min_by(_c(key), F.struct((-_c(value)).alias("v"), _c(key).alias("k")))


def argmin_key(key, value) -> Column:
    """Aggregate: the key with the smallest value, smallest key on ties."""
    return F.min_by(_c(key), F.struct(_c(value).alias("v"), _c(key).alias("k")))


def hour_label(hour, wrap: bool, sep: str) -> Column:
    """'HH:00<sep>HH:00' for an hour and the next; with wrap 23 is followed by 00."""
    h = _c(hour)
    nxt = (h + 1) % 24 if wrap else h + 1
    return F.format_string(f"%02d:00{sep}%02d:00", h, nxt)


def exact_sum(c) -> Column:
    """Sum of a double column as an exact decimal, returned as double.

    Used where the result is rounded: a floating-point sum depends on the
    order partitions are added, which can move a value across a rounding tie.
    """
    return F.sum(_c(c).cast("decimal(38,9)")).cast("double")


def exact_avg(c) -> Column:
    """Mean from an exact decimal sum (nulls ignored, as in ``avg``)."""
    return exact_sum(c) / F.count(_c(c))
