"""Lenient date parsing and the Sunday-to-Saturday epidemiological week.

A date is text of the form year-month-day with a four-digit year and one or
two digit month and day, naming a real calendar day inside the range that
nanosecond timestamps can hold.  Anything else is no date and becomes null;
in particular a mistyped year such as 9999 can never become the snapshot.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sentinela.functions.text import sql_name, sql_string
from sentinela.schema import MAX_DATE, MIN_DATE

ISO_DATE_REGEX = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_date(
    c: Column | str,
    pattern: str | None = None,
    shape: str = ISO_DATE_REGEX,
) -> Column:
    """Parse text to a date; impossible, malformed or out-of-range text is null.

    ``shape`` is a regular expression the whole text must match.  ISO-shaped
    text (the default) is converted by a plain cast, the cheapest date parse
    Spark has; another ``pattern`` (with a matching ``shape``) goes through
    the pattern parser.
    """
    if isinstance(c, str):
        n = sql_name(c)
        shaped = f"CASE WHEN {n} RLIKE {sql_string(shape)} THEN {n} END"
        parsed = (f"try_to_date({shaped}, {sql_string(pattern)})" if pattern
                  else f"try_cast({shaped} AS DATE)")
        return F.expr(f"CASE WHEN {parsed} BETWEEN DATE'{MIN_DATE}' AND DATE'{MAX_DATE}' THEN {parsed} END")
    c = _col(c)
    shaped_col = F.when(c.rlike(shape), c)
    parsed_col = F.try_to_date(shaped_col, pattern) if pattern else shaped_col.try_cast("date")
    return F.when(parsed_col.between(F.lit(MIN_DATE).cast("date"), F.lit(MAX_DATE).cast("date")), parsed_col)


def delay_days(end: Column | str, start: Column | str) -> Column:
    """Whole days from ``start`` to ``end``."""
    return F.datediff(_col(end), _col(start))


def epi_week_of(d: Column | str) -> Column:
    """Epidemiological week text YYYYWW of a date.

    Weeks run Sunday to Saturday and belong to the year of their Wednesday;
    the week number is (day of year of that Wednesday - 1) div 7 + 1.  This
    is not the ISO week.
    """
    d = _col(d)
    wednesday = F.date_add(d, F.lit(4) - F.dayofweek(d))
    week = F.floor((F.dayofyear(wednesday) - 1) / 7).cast("int") + 1
    return F.format_string("%04d%02d", F.year(wednesday), week)
