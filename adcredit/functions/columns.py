"""Reusable Column expressions: the paid rule, exact money ratios, calendar buckets
and explicit NULL-aware orderings."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# CRM status of a successful sale.
SUCCESS_STATUS = 142

# Mediums that the attribution model's description lists as paid.
LISTED_PAID_MEDIUMS = ("cpc", "cpm", "cpa", "youtube", "cpp", "tg", "social")

# utm_source values of the two ad platforms that the dashboards cover.
AD_PLATFORM_SOURCES = ("yandex", "vk")

# Medium value of unpaid search traffic.
ORGANIC_MEDIUM = "organic"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_paid(medium: str | Column = "medium") -> Column:
    """A visit is paid when its medium is present and differs from ``organic``
    exactly (case and blanks matter)."""
    m = _col(medium)
    return m.isNotNull() & (m != F.lit(ORGANIC_MEDIUM))


def is_listed_paid(
    medium: str | Column = "medium", mediums: Iterable[str] = LISTED_PAID_MEDIUMS
) -> Column:
    """A visit is paid when its medium is exactly one of ``mediums``."""
    m = _col(medium)
    return m.isNotNull() & m.isin(list(mediums))


def is_organic(medium: str | Column = "medium") -> Column:
    """A visit is organic when its medium is exactly ``organic``."""
    m = _col(medium)
    return m.isNotNull() & (m == F.lit(ORGANIC_MEDIUM))


def same_key(left: str | Column, right: str | Column) -> Column:
    """Equality of two text keys for a join in which one key may hold a large share of the rows.

    The second condition adds nothing to the result.  It makes Spark shuffle both sides for this join alone,
    rather than keep an earlier window's or aggregate's partitions, and only then can
    adaptive execution split a heavy key over several tasks."""
    a, b = _col(left), _col(right)
    return (a == b) & (F.length(a) == F.length(b))


def calendar_day(ts: str | Column) -> Column:
    """Calendar date of a zone-less timestamp."""
    return F.to_date(_col(ts))


def week_start(day: str | Column) -> Column:
    """Monday of the ISO week of a date."""
    return F.trunc(_col(day), "week")


def month_start(day: str | Column) -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(_col(day), "month")


def day_lag(later: str | Column, earlier: str | Column) -> Column:
    """Whole calendar days between two timestamps' dates (23:59 to 00:01 is 1)."""
    return F.datediff(calendar_day(later), calendar_day(earlier))


def exact_ratio(numerator: str | Column, denominator: str | Column, scale_by: int = 1) -> Column:
    """``numerator * scale_by / denominator`` rounded once to 2 decimals, halves away
    from zero, as ``decimal(20,2)``.  NULL when the divisor is 0 or NULL or the
    numerator is NULL.

    The rounding is done in integer arithmetic on ``decimal(38,0)``:
    ``round(n/d, 2) = sign * floor((|n|*200 + |d|) / (2|d|)) / 100``, which is exact
    for any integer inputs, unlike a decimal division that first rounds to a fixed
    scale and then again to 2 places.
    """
    n = _col(numerator).cast("decimal(38,0)") * F.lit(scale_by)
    d = _col(denominator).cast("decimal(38,0)")
    abs_d = F.abs(d)
    hundredths = F.call_function(
        "div", F.abs(n) * F.lit(200) + abs_d, F.nullif(abs_d * F.lit(2), F.lit(0))
    )
    signed = F.when((n < 0) != (d < 0), -hundredths).otherwise(hundredths)
    return (signed.cast("decimal(20,0)") / F.lit(100)).cast("decimal(20,2)")


def zero_guarded_ratio(
    numerator: str | Column, denominator: str | Column, scale_by: int = 1
) -> Column:
    """``exact_ratio`` that gives 0 instead of NULL for a zero divisor."""
    d = _col(denominator)
    return (
        F.when(d == 0, F.lit(0).cast("decimal(20,2)"))
        .otherwise(exact_ratio(numerator, d, scale_by))
        .cast("decimal(20,2)")
    )
