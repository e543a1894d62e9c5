"""Safe parsing of exported text.

CRM exports carry dirt (``n/a``, ``1,250``, ``$5``, ``03/07/2023``, impossible
dates). Each parser here returns NULL for a value it cannot read and never
fails a run. All of them are built-in column expressions, so they stay inside
whole-stage code generation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, and an
# optional exponent. Thousands separators, currency signs and NaN do not match.
NUMBER_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"

# A calendar date written year-month-day with a four-digit year and one- or
# two-digit month and day.
DATE_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"

# Stage labels as exported, lower-cased and trimmed, and what staging calls them.
STAGE_NAMES = {
    "won": "closed_won",
    "lost": "closed_lost",
    "engaging": "engaging",
    "prospecting": "prospecting",
}
UNKNOWN_STAGE = "unknown"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c) -> Column:
    """Remove leading and trailing space characters (tabs and other whitespace stay)."""
    return F.trim(_col(c))


def is_blank(c) -> Column:
    """True when the value is NULL or only spaces."""
    t = strip_spaces(c)
    return t.isNull() | (t == "")


def parse_whole_number(c) -> Column:
    """Parse decimal text to a whole number, rounding halves away from zero.

    Values that are not plain decimal numbers, or that need more than 18 digits,
    become NULL.
    """
    t = strip_spaces(c)
    return F.when(t.rlike(NUMBER_TEXT), t.try_cast("decimal(18,0)")).cast("bigint")


def parse_ymd_date(c) -> Column:
    """Parse ``yyyy-m-d`` text to a date; anything else, or an impossible date, is NULL."""
    t = strip_spaces(c)
    return F.when(t.rlike(DATE_TEXT), F.try_to_date(t, "yyyy-M-d"))


def stage_text(c) -> Column:
    """The exported stage lower-cased and trimmed, the form the stage rules test."""
    return F.lower(strip_spaces(c))


def normalise_stage(c) -> Column:
    """Map an exported stage to ``closed_won``, ``closed_lost``, ``engaging``,
    ``prospecting`` or, for anything else including NULL, ``unknown``."""
    names = F.create_map(*[F.lit(x) for pair in STAGE_NAMES.items() for x in pair])
    return F.coalesce(names[stage_text(c)], F.lit(UNKNOWN_STAGE))


def stage_is(c, raw_label: str) -> Column:
    """True when the exported stage reads ``raw_label``; never NULL."""
    return F.coalesce(stage_text(c) == raw_label, F.lit(False))


def key_of(c) -> Column:
    """Join key of a CRM name: trimmed and lower-cased, so case and padding never separate keys."""
    return F.lower(strip_spaces(c))
