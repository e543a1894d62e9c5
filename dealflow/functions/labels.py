"""Business labels derived from a single row."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Deal-size bands by close value: Large from 30000, Medium from 10000, Small above 0.
LARGE_DEAL = 30000
MEDIUM_DEAL = 10000
# Sales-cycle bands by days to close: Fast up to 30 days, Normal up to 60.
FAST_CYCLE_DAYS = 30
NORMAL_CYCLE_DAYS = 60


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def deal_size_category(close_value="close_value", large: int = LARGE_DEAL, medium: int = MEDIUM_DEAL) -> Column:
    """``Large``, ``Medium``, ``Small`` or, for zero, negative and NULL values, ``Unknown``."""
    v = _col(close_value)
    return (
        F.when(v >= large, "Large")
        .when(v >= medium, "Medium")
        .when(v > 0, "Small")
        .otherwise("Unknown")
    )


def sales_cycle_category(days="days_to_close", fast: int = FAST_CYCLE_DAYS, normal: int = NORMAL_CYCLE_DAYS) -> Column:
    """``Fast``, ``Normal`` or ``Slow``; a deal without a cycle (still open) counts as ``Slow``."""
    d = _col(days)
    return F.when(d <= fast, "Fast").when(d <= normal, "Normal").otherwise("Slow")


def quarter_label(date) -> Column:
    """Calendar quarter such as ``2017-Q1``; NULL without a date."""
    d = _col(date)
    return F.concat(F.lpad(F.year(d).cast("string"), 4, "0"), F.lit("-Q"), F.quarter(d).cast("string"))


def month_label(date) -> Column:
    """Calendar month such as ``2017-03``; NULL without a date."""
    return F.date_format(_col(date), "yyyy-MM")


def currency_text(amount) -> Column:
    """Whole amount as currency text: ``$0``, ``$1,465``, ``-$1,465``; NULL stays NULL."""
    a = _col(amount).cast("bigint")
    return F.when(
        a.isNotNull(),
        F.concat(F.when(a < 0, F.lit("-$")).otherwise(F.lit("$")), F.format_number(F.abs(a), 0)),
    )
