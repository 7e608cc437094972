"""Column expressions the planning rules are written in.

All of these are native Spark expressions, so they stay inside whole-stage
code generation. The rounding helpers work on doubles on purpose: the
planning rules were defined on floating-point arithmetic, and a ceiling
applied to float noise (``1.1 * 100 = 110.00000000000001``) would add a
whole batch, so values are snapped to six decimals before a ceiling.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SNAP_DECIMALS = 6

# Decimal type of summed quantities and money in the reports.
SUM_DECIMAL = "decimal(38,4)"


def as_date(value: dt.date | str) -> dt.date:
    """Accept a date or an ISO date text."""
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def iso_year_week(d: Column) -> Column:
    """ISO week-year times 100 plus ISO week number, as an int (2021-01-03 -> 202053)."""
    return (F.extract(F.lit("YEAROFWEEK"), d) * 100 + F.weekofyear(d)).cast("int")


def iso_year_week_of(day: dt.date) -> int:
    """The same key for a Python date, used for parameters."""
    year, week, _ = day.isocalendar()
    return year * 100 + week


def iso_week_monday(year_week: Column) -> Column:
    """Monday of an ISO week given as ``YYYYWW``; 4 January lies in week 1."""
    first = F.date_trunc("week", F.make_date(F.floor(year_week / 100).cast("int"), F.lit(1), F.lit(4))).cast("date")
    return F.date_add(first, (year_week % 100 - 1) * 7)


def clamp_to(d: Column, floor_day: dt.date) -> Column:
    """Move dates before ``floor_day`` to it; a null date stays null."""
    return F.when(d < F.lit(floor_day), F.lit(floor_day)).otherwise(d)


def to_double(x: Column) -> Column:
    return x.cast("double")


def half_even(x: Column, decimals: int = 0) -> Column:
    """Round a double half to even at ``decimals`` places."""
    scale = 10.0 ** decimals
    if decimals == 0:
        return F.rint(x)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def snap(x: Column, decimals: int = SNAP_DECIMALS) -> Column:
    """Remove float noise below ``decimals`` places (half to even)."""
    return half_even(x, decimals)


def snapped_ceil(x: Column) -> Column:
    """Ceiling of a double after snapping it; null stays null."""
    return F.ceil(snap(to_double(x)))


def away_from_zero(x: Column) -> Column:
    """``sign(x) * ceiling(|x|)`` of a snapped double, as a long."""
    s = snap(to_double(x))
    return (F.signum(s) * F.ceil(F.abs(s))).cast("long")


def zero_if_null(x: Column) -> Column:
    return F.coalesce(x, F.lit(0))


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double; null on a zero or null divisor."""
    return F.try_divide(to_double(num), to_double(den))


def plus_zero(x: Column) -> Column:
    """Normalise a negative zero to zero so equal values compare and hash equal."""
    return x + F.lit(0.0)


def strip_all_space(s: Column) -> Column:
    """Remove every white-space character, no-break spaces included, as keys typed into sheets need."""
    return F.regexp_replace(s, r"(?U)\s+", "")


def clean_key(s: Column) -> Column:
    """Key typed by hand: white space removed and upper-cased."""
    return F.upper(strip_all_space(s))


def first_token(s: Column, sep: str = "_") -> Column:
    """Text before the first separator; the whole text when there is none."""
    return F.substring_index(s, sep, 1)


def starts_with_any(s: Column, prefixes) -> Column:
    """True when ``s`` starts with one of ``prefixes`` (case-sensitive); null for null."""
    prefixes = list(prefixes)
    if not prefixes:
        return F.when(s.isNotNull(), F.lit(False))
    cond = None
    for p in prefixes:
        c = s.startswith(p)
        cond = c if cond is None else (cond | c)
    return cond


def class_is(material: Column, letters: str) -> Column:
    """Material key class test on the first letter, e.g. ``'HF'`` for bulk and packed."""
    return F.substring(material, 1, 1).isin(list(letters))


def decimal_comma(x: Column, decimals: int = 2) -> Column:
    """Fixed decimals, half away from zero, decimal comma, no grouping; null stays null.

    ``1234.5 -> '1234,50'``, ``-0.125 -> '-0,13'``.
    """
    rounded = F.round(x.cast("decimal(38,8)"), decimals).cast(f"decimal(38,{decimals})")
    return F.translate(rounded.cast("string"), ".", ",")


def period_key(period_text: str) -> int:
    """``'PPP.YYYY'`` to ``YYYY * 1000 + PPP`` (``'003.2024' -> 2024003``)."""
    ppp, yyyy = period_text.split(".")
    return int(yyyy) * 1000 + int(ppp)


def quarter_of(period: int) -> str | None:
    """Periods 1-12 to ``Q1``-``Q4``; special periods (13+) have no quarter."""
    if 1 <= period <= 12:
        return f"Q{(period - 1) // 3 + 1}"
    return None
