"""Column builders shared by the operators. All are built-in Spark expressions."""

from adcredit.functions.columns import (
    LISTED_PAID_MEDIUMS,
    SUCCESS_STATUS,
    AD_PLATFORM_SOURCES,
    calendar_day,
    day_lag,
    exact_ratio,
    is_paid,
    is_listed_paid,
    month_start,
    week_start,
    zero_guarded_ratio,
)

__all__ = [
    "LISTED_PAID_MEDIUMS",
    "SUCCESS_STATUS",
    "AD_PLATFORM_SOURCES",
    "calendar_day",
    "day_lag",
    "exact_ratio",
    "is_paid",
    "is_listed_paid",
    "month_start",
    "week_start",
    "zero_guarded_ratio",
]
