"""Column-level profiling for any table. NaN is treated as missing throughout."""

import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    get,
    lit,
    percentile_approx,
    stddev_samp,
    try_divide,
)
from pyspark.sql.types import NumericType

from tracklake.errors import InsufficientData
from tracklake.frames import aggregate_to_rows, create_small_df
from tracklake.functions.sql_text import identifier, string
from tracklake.operators.clean import nan_to_null
from tracklake.operators.quantiles import QUARTILES, Extent, exact_quantiles
from tracklake.operators.ranking import top_rows
from tracklake.operators.scaling import complete_cases


def table_summary(table: DataFrame) -> DataFrame:
    """Summarise the row and column counts, and each column's type and missing values."""
    counts = aggregate_to_rows(
        nan_to_null(table),
        (
            f"{string(name)} AS column_name, {string(data_type)} AS data_type,"
            f" count(*) AS row_count, {len(table.columns)} AS column_count,"
            f" count({identifier(name)}) AS non_null_count"
            for name, data_type in table.dtypes
        ),
    )
    missing = col("row_count") - col("non_null_count")
    return counts.withColumns(
        {
            "missing_count": missing,
            "missing_pct": try_divide(100 * missing, "row_count"),
        }
    )


def missing_values(table: DataFrame) -> DataFrame:
    """Return the columns with missing values, ordered by descending missing count."""
    missing_df = (
        table_summary(table)
        .where("missing_count > 0")
        .select("column_name", "missing_count")
    )
    return top_rows(
        missing_df, [desc("missing_count"), "column_name"], len(table.columns)
    )


def numeric_columns(table: DataFrame) -> list[str]:
    """Return the names of the numeric columns, excluding booleans."""
    return [
        field.name for field in table.schema if isinstance(field.dataType, NumericType)
    ]


def _unpivot_columns(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot columns into a double `value`, with the column index as `series`."""
    casts_sql = ", ".join(
        f"nanvl(double({identifier(name)}), NULL)" for name in columns
    )
    return table.selectExpr(f"posexplode(array({casts_sql})) AS (series, value)")


def describe_numeric(table: DataFrame) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles per numeric column.

    The input is scanned several times, so it should be materialised first.
    """
    columns = numeric_columns(table)
    if not columns:
        raise InsufficientData("the input has no numeric column")
    values_df = _unpivot_columns(table, columns).dropna().withColumn("weight", lit(1))
    stats_df = values_df.groupBy("series").agg(
        count("*").alias("size"),
        avg("value").alias("mean"),
        stddev_samp("value").alias("std"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    stats = {row.series: row for row in stats_df.collect()}
    quartiles = exact_quantiles(
        values_df,
        {series: Extent(row.size, row.low, row.high) for series, row in stats.items()},
    )

    def get_column_stats(series: int) -> tuple:
        if series not in stats:
            return (0, *[None] * 7)
        row = stats[series]
        return (row.size, row.mean, row.std, row.low, *quartiles[series], row.high)

    return create_small_df(
        table.sparkSession,
        [(name, *get_column_stats(series)) for series, name in enumerate(columns)],
        "column_name string, value_count long, mean double, std double, min_value double,"
        " q1 double, median double, q3 double, max_value double",
    )


def approx_quartiles(
    table: DataFrame, columns: Sequence[str], accuracy: int = 5000
) -> DataFrame:
    """Compute approximate quartiles and the exact count, min and max in a single pass.

    The relative rank error is at most 1 / `accuracy`. Each column is a separate group, so
    sketch merging is distributed across tasks.
    """
    # Add a null placeholder per column so that it appears in the result even if the table is empty.
    placeholders = table.sparkSession.range(len(columns), numPartitions=1).selectExpr(
        "int(id)", "NULL"
    )
    stats_df = (
        _unpivot_columns(table, columns)
        .union(placeholders)
        .groupBy("series")
        .agg(
            get(lit(list(columns)), "series").alias("column_name"),
            count("value").alias("value_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            percentile_approx("value", QUARTILES, accuracy).alias("quartiles"),
        )
    )
    return stats_df.selectExpr(
        "column_name",
        "value_count",
        "min_value",
        "quartiles[0] AS q1",
        "quartiles[1] AS median",
        "quartiles[2] AS q3",
        "max_value",
    )


def correlation_matrix(table: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation for each ordered feature pair, using complete cases only.

    The coefficient is null if either feature is constant.
    """
    cast_exprs = [f"double({identifier(name)})" for name in features]
    # Grouping by matrix row keeps the generated code small enough to compile.
    exploded_df = complete_cases(table, features).selectExpr(
        *(f"coalesce({expr}, 0D) AS y{index}" for index, expr in enumerate(cast_exprs)),
        f"posexplode(array({', '.join(cast_exprs)})) AS (a, x)",
    )
    covariances_sql = ", ".join(
        f"covar_pop(coalesce(x, 0D), y{b})" for b in range(len(features))
    )
    stats_df = exploded_df.groupBy("a").agg(
        count("*").alias("size"),
        F.expr("min(x) < max(x) AS varies"),
        F.expr(f"array({covariances_sql}) AS covariances"),
    )
    stats = {row.a: row for row in stats_df.collect()}
    stddevs = {
        a: math.sqrt(row.covariances[a]) for a, row in stats.items() if row.varies
    }

    def compute_correlation(a: int, b: int) -> float | None:
        if not (stddevs.get(a) and stddevs.get(b)):
            return None
        covariance = stats[min(a, b)].covariances[max(a, b)]
        return (
            1.0
            if a == b
            else max(-1.0, min(1.0, covariance / (stddevs[a] * stddevs[b])))
        )

    row_count = stats[0].size if stats else 0
    return create_small_df(
        table.sparkSession,
        [
            (features[a], features[b], compute_correlation(a, b), row_count)
            for a, b in product(range(len(features)), repeat=2)
        ],
        "feature_a string, feature_b string, correlation double, track_count long",
    )
