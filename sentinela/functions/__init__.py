"""Column expressions: missing text, lenient dates, weeks and municipality codes."""

from sentinela.functions.codes import code_format_class, lenient_key, strip_space
from sentinela.functions.dates import delay_days, epi_week_of, lenient_date
from sentinela.functions.text import clean_text, is_missing, missing_token
from sentinela.functions.weeks import epi_week, epi_year

__all__ = [
    "clean_text", "code_format_class", "delay_days", "epi_week", "epi_week_of", "epi_year",
    "is_missing", "lenient_date", "lenient_key", "missing_token", "strip_space",
]
