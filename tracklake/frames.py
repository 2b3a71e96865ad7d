"""Small helpers for building and validating DataFrames."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import expr, inline_outer
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tracklake.errors import InsufficientData


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a small number of Python rows.

    Converting via Arrow embeds the rows in the query plan, so reading them starts no Python worker.
    """
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def aggregate_to_rows(
    df: DataFrame, row_exprs: Iterable[str], by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate in a single pass, returning one row per group for each entry in `row_exprs`.

    Each entry is a comma-separated list of aliased SQL expressions. Without `by`, the rows are
    returned even if the input is empty.
    """
    structs = ", ".join(f"struct({row_expr})" for row_expr in row_exprs)
    aggregated_df = df.groupBy(*by).agg(expr(f"array({structs}) AS rows"))
    return aggregated_df.select(*by, inline_outer("rows"))


def collect_bounded(df: DataFrame, max_rows: int) -> list[Row]:
    """Collect all rows to the driver, raising `ValueError` if there are more than `max_rows`."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(f"expected at most {max_rows} rows of {', '.join(df.columns)}")
    return rows


def get_existing_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the requested columns that exist in the DataFrame, in the requested order."""
    available = set(df.columns)
    return [name for name in columns if name in available]


def require_columns(df: DataFrame, *columns: str) -> None:
    """Raise `InsufficientData` if the DataFrame is missing any of the given columns."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise InsufficientData(f"the input has no column {', '.join(missing)}")
