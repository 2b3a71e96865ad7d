"""Tokenization of free text."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    transform,
)

# A run of letters, digits, underscores and apostrophes that does not start with an apostrophe.
_WORD_PATTERN = r"[\p{L}\p{N}_][\p{L}\p{N}_']*+"


def extract_words(text: Column) -> Column:
    """Extract lowercase words in order, stripping a trailing 's and dropping numeric tokens."""
    tokens = regexp_extract_all(lower(text), lit(_WORD_PATTERN), 0)
    stems = transform(tokens, lambda word: regexp_replace(word, r"'s\z", ""))
    return F.filter(stems, lambda word: word.rlike(r"\P{N}"))
