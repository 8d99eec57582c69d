"""Parsing of the raw match-day text found in season files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-first dates with a two- or four-digit year, and ISO dates; day and month
# may have one or two digits.
DAY_FIRST = r"^(\d{1,2})/(\d{1,2})/(\d{2}|\d{4})$"
ISO_DATE = r"^(\d{4})-(\d{1,2})-(\d{1,2})$"

# Two-digit years from this value up belong to the 1900s, below it to the 2000s.
CENTURY_PIVOT = 69


def date_format_kind(raw: Column) -> Column:
    """Which layout a raw date has: 'short_year', 'long_year', 'iso', or null."""
    year_digits = F.length(F.regexp_extract(raw, DAY_FIRST, 3))
    return (
        F.when(raw.rlike(DAY_FIRST) & (year_digits == 2), F.lit("short_year"))
        .when(raw.rlike(DAY_FIRST) & (year_digits == 4), F.lit("long_year"))
        .when(raw.rlike(ISO_DATE), F.lit("iso"))
    )


def parse_match_date(raw: Column, pivot: int = CENTURY_PIVOT) -> Column:
    """Parse one raw date per row; impossible dates and other text become null.

    Each row is parsed on its own, so files that mix layouts lose nothing.
    Day-first text is rewritten as year-month-day with the century resolved,
    and one strict ``try_to_date`` validates the calendar date; the expression
    stays small, so it compiles into the scan's generated code.
    """
    parts = F.split(raw, "/")
    yy = F.get(parts, 2)
    century = F.when(yy >= F.lit(f"{pivot:02d}"), F.lit("19")).otherwise(F.lit("20"))
    year = F.when(F.length(yy) == 2, F.concat(century, yy)).otherwise(yy)
    iso_text = F.when(raw.rlike(DAY_FIRST), F.concat_ws("-", year, F.get(parts, 1), F.get(parts, 0))).when(
        raw.rlike(ISO_DATE), raw
    )
    return F.try_to_date(iso_text, "yyyy-M-d")
