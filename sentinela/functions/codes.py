"""Municipality code expressions.

Records carry six-digit municipality codes (the seven-digit official code
without its check digit).  The exact rule compares the text as given; the
lenient rule strips surrounding white space and keeps the first six
characters, so seven-digit and padded codes also match.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sentinela.functions.text import is_missing

_EDGE_SPACE = r"^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing spaces, tabs and line breaks."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def lenient_key(c: Column | str) -> Column:
    """Lenient membership key: stripped text cut to six characters; null if missing."""
    c = _col(c)
    return F.when(~is_missing(c), F.substring(strip_space(c), 1, 6))


def code_format_class(c: Column | str) -> Column:
    """'missing', 'six_digits', 'seven_digits', 'padded' or 'other'."""
    c = _col(c)
    stripped = strip_space(c)
    return (
        F.when(is_missing(c), F.lit("missing"))
        .when(c.rlike(r"^[0-9]{6}\z"), F.lit("six_digits"))
        .when(c.rlike(r"^[0-9]{7}\z"), F.lit("seven_digits"))
        .when(stripped.rlike(r"^[0-9]{6,7}\z"), F.lit("padded"))
        .otherwise(F.lit("other"))
    )
