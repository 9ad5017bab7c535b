"""Missing-text handling.

Source files spell a missing value in many ways.  Every job treats a null
or an exact missing token as missing; any other text is kept untouched.

The helpers are applied to dozens of columns at once, so for a column name
they build one SQL expression (a single call into the JVM) rather than a
tree of Python column objects.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sentinela.schema import MISSING_TOKENS


def sql_string(text: str) -> str:
    """A Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_name(name: str) -> str:
    """A quoted Spark SQL column name."""
    return "`" + name.replace("`", "``") + "`"


TOKENS = "(" + ", ".join(sql_string(t) for t in MISSING_TOKENS) + ")"


def is_missing(c: Column | str) -> Column:
    """True when the text is null or exactly one of the missing tokens."""
    if isinstance(c, str):
        n = sql_name(c)
        return F.expr(f"({n} IS NULL OR {n} IN {TOKENS})")
    return c.isNull() | c.isin(*MISSING_TOKENS)


def clean_text(c: Column | str) -> Column:
    """The text itself, or null when it is missing."""
    if isinstance(c, str):
        n = sql_name(c)
        return F.expr(f"CASE WHEN {n} IN {TOKENS} THEN NULL ELSE {n} END")
    return F.when(~c.isin(*MISSING_TOKENS), c)


def missing_token(c: Column | str) -> Column:
    """'<null>' for a real null, the token for a missing token, else null."""
    if isinstance(c, str):
        n = sql_name(c)
        return F.expr(f"CASE WHEN {n} IS NULL THEN '<null>' WHEN {n} IN {TOKENS} THEN {n} END")
    return F.when(c.isNull(), F.lit("<null>")).when(c.isin(*MISSING_TOKENS), c)
