"""Euclidean distances from each row to given points."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr

from tracklake.functions.sql_text import double
from tracklake.kernels.kmeans import make_center_finder

Point = Sequence[float]


def _squared_distance_sql(coordinates: Sequence[str], point: Point) -> str:
    return " + ".join(
        f"power({c} - {double(x)}, 2)" for c, x in zip(coordinates, point)
    )


def squared_distance(coordinates: Sequence[str], point: Point) -> Column:
    """Return each row's squared distance to a point, given a SQL expression per coordinate."""
    return expr(_squared_distance_sql(coordinates, point))


def nearest_center(coordinates: Sequence[str], centers: Mapping[int, Point]) -> Column:
    """Return a struct with the nearest center's `squared` distance and `cluster` label.

    Ties are broken by the lowest label.
    """
    candidates = [
        f"named_struct('squared', {_squared_distance_sql(coordinates, point)}, 'cluster', {label}L)"
        for label, point in centers.items()
    ]
    # `least` skips nulls and requires two arguments, even if there is only one center.
    return expr(f"least({', '.join(candidates)}, NULL)")


def nearest_centers(
    vector_col: str, center_sets: Sequence[Mapping[int, Point]]
) -> Column:
    """Return an array with one `nearest_center` struct per center set, using an Arrow UDF."""
    return_type = "array<struct<squared: double, cluster: long>>"
    return arrow_udf(make_center_finder(center_sets), return_type)(vector_col)


def similarity(distance: Column) -> Column:
    """Convert a distance to a similarity score that is 1 for equal vectors and decays toward 0."""
    return 1 / (1 + distance)
