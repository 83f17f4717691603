"""Date parsing for month/day/two-digit-year text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SHORT_DATE_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{2})$"


def parse_short_date(c: str | Column, pivot: int = 69) -> Column:
    """Parse ``m/d/yy`` into a DATE, or null when the text is not a real date.

    Two-digit years at or above ``pivot`` are 19xx, the others 20xx (the
    classic C-library rule, 69 by default).  Everything stays a JVM
    expression: regex split, a century ``when`` and a non-raising date build.
    """
    s = F.col(c) if isinstance(c, str) else c
    month = F.regexp_extract(s, SHORT_DATE_PATTERN, 1)
    day = F.regexp_extract(s, SHORT_DATE_PATTERN, 2)
    yy = F.regexp_extract(s, SHORT_DATE_PATTERN, 3).try_cast("int")
    year = F.when(yy >= pivot, yy + 1900).otherwise(yy + 2000)
    iso = F.format_string("%04d-%02d-%02d", year, month.try_cast("int"), day.try_cast("int"))
    parsed = F.try_to_date(iso, "yyyy-MM-dd")
    # A rolled-over date (2/30) would not print back as the same text.
    ok = s.rlike(SHORT_DATE_PATTERN) & (F.date_format(parsed, "yyyy-MM-dd") == iso)
    return F.when(ok, parsed)


def short_date_iso(c: str | Column, pivot: int = 69) -> Column:
    """``m/d/yy`` text to ISO ``yyyy-mm-dd`` text (null when unparseable)."""
    return F.date_format(parse_short_date(c, pivot), "yyyy-MM-dd")
