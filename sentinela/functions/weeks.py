"""Epidemiological year and week taken from the supplied onset-week text.

The week text ``YYYYWW`` already follows the Sunday-to-Saturday rule, so it
is sliced, never recomputed from dates.  The year of onset is the first four
characters, which differs from the notification year for late-December
onsets notified in January.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epi_year(week_text: Column | str) -> Column:
    """Characters 1-4 of the week text; null when the text is null."""
    return F.substring(_col(week_text), 1, 4)


def epi_week(week_text: Column | str) -> Column:
    """Characters 5-6 of the week text; empty for a four-character text."""
    return F.substring(_col(week_text), 5, 2)
