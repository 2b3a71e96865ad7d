"""General-purpose column expressions."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import bround, lit, pmod, split, try_divide, xxhash64

MILLISECONDS_PER_MINUTE = 60_000

# Artist lists are delimited by a comma and a space; members of a collaboration by a semicolon.
ARTIST_SEPARATOR = ", "
MEMBER_SEPARATOR = ";"


def is_non_empty(text: Column) -> Column:
    """Return whether a string is neither null nor empty. Whitespace counts as content."""
    return text.isNotNull() & (text != "")


def duration_minutes(milliseconds: Column) -> Column:
    """Convert milliseconds to minutes without rounding."""
    return milliseconds / MILLISECONDS_PER_MINUTE


def split_names(text: Column, separator: str = ARTIST_SEPARATOR) -> Column:
    """Split on a literal separator, preserving order, duplicates, empty strings and null input."""
    return split(text, re.escape(separator))


def percentage(part: Column, total: Column) -> Column:
    """Return a percentage rounded half-even to one decimal place, or null if `total` is 0."""
    return bround(try_divide(part * 100, total), 1)


def stable_bucket(key: Column, num_buckets: int | Column, seed: int = 0) -> Column:
    """Hash the key and seed to a bucket from 0 to `num_buckets` - 1.

    Unlike `rand`, the result is deterministic across repartitions, reruns and task retries.
    """
    return pmod(xxhash64(lit(seed), key), lit(num_buckets))


def stable_uniform(key: Column, seed: int = 0) -> Column:
    """Hash the key and seed to a deterministic pseudo-random number in [0, 1)."""
    return stable_bucket(key, 2**53, seed) / 2**53
