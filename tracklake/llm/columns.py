"""Column expressions shared across operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    element_at,
    flatten,
    lit,
    make_valid_utf8,
    sequence,
    size,
    transform,
    zip_with,
)

# Whitespace is the ASCII space plus the control characters from tab to carriage return.
WHITESPACE = r"[\x20\x09-\x0D]"
NON_WHITESPACE = r"[^\x20\x09-\x0D]"

_CUMSUM_CHUNK_SIZE = 256


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and sanitized `text` to avoid name collisions with temporary columns."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with a column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once per row.

    Spark re-evaluates an expression at every reference inside a lambda, for each array element.
    Aliasing it in an earlier projection is not enough, because filter pushdown inlines the alias.
    """
    return transform(array(value), lambda x: func(x))[0]


def total(numbers: Column, data_type: str = "long") -> Column:
    """Sum the elements of an array as `data_type`."""
    return aggregate(numbers, lit(0).cast(data_type), lambda acc, x: acc + x)


def running_totals(numbers: Column, data_type: str = "long") -> Column:
    """Return the cumulative sums of a non-empty array.

    Appending to an array copies it, so sums are computed within small chunks and then across them.
    """

    def accumulate(chunk: Column, initial: Column) -> Column:
        return aggregate(
            chunk,
            array(initial).cast(f"array<{data_type}>"),
            lambda acc, x: concat(acc, array(element_at(acc, -1) + x)),
        )

    def split_into_chunks(values: Column) -> Column:
        starts = sequence(lit(1), size(values), lit(_CUMSUM_CHUNK_SIZE))
        return transform(
            starts, lambda start: F.slice(values, start, _CUMSUM_CHUNK_SIZE)
        )

    def accumulate_chunks(chunks: Column) -> Column:
        offsets = accumulate(
            transform(chunks, lambda chunk: total(chunk, data_type)), lit(0)
        )
        sums = zip_with(chunks, F.slice(offsets, 1, size(chunks)), accumulate)
        return flatten(
            transform(sums, lambda chunk: F.slice(chunk, 2, _CUMSUM_CHUNK_SIZE))
        )

    return bind_once(bind_once(numbers, split_into_chunks), accumulate_chunks)
