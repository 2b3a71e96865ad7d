"""Parsing of release dates in mixed formats."""

import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    nullif,
    regexp_replace,
    regexp_substr,
    when,
    year,
)

EARLIEST_PLAUSIBLE_YEAR = 1900

# Maps each supported format (Y-M-D, Y-M or Y; D-M-Y; M/D/Y) to its year-first regex replacement.
_DATE_PATTERNS = {
    r"\A\d{4}(-\d\d?){0,2}\z": "$0",
    r"\A(\d\d?)-(\d\d?)-(\d{4})\z": "$3-$2-$1",
    r"\A(\d\d?)/(\d\d?)/(\d{4})\z": "$3-$1-$2",
}


def release_year(text: Column, max_year: int | None = None) -> Column:
    """Extract the year from a date string, or return null if it cannot be parsed.

    A valid date in a supported format yields its year with no range check. Other strings are
    accepted only if they start with a year from 1900 to `max_year`, which defaults to the current
    year. Whitespace is not trimmed.
    """
    if max_year is None:
        max_year = datetime.date.today().year
    normalized_date = coalesce(
        *(
            when(text.rlike(pattern), regexp_replace(text, pattern, replacement))
            for pattern, replacement in _DATE_PATTERNS.items()
        )
    )
    parsed_year = nullif(year(normalized_date.try_cast("date")), lit(0))
    year_prefix = regexp_substr(text, lit(r"\A\d{4}")).cast("int")
    fallback_year = when(
        year_prefix.between(EARLIEST_PLAUSIBLE_YEAR, max_year), year_prefix
    )
    return coalesce(parsed_year, fallback_year)
