"""Assign tracks to clusters and build cluster summary tables."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, percentile, sqrt

from tracklake.errors import InsufficientData
from tracklake.frames import (
    aggregate_to_rows,
    collect_bounded,
    require_columns,
    create_small_df,
)
from tracklake.functions.columns import is_non_empty
from tracklake.functions.geometry import Point, nearest_center, nearest_centers
from tracklake.functions.sql_text import identifier, string
from tracklake.operators.aggregates import (
    GENRE_MEANS,
    count_and_means,
    segment_memberships,
    with_all_segments,
)
from tracklake.operators.distributions import whiskers_and_outliers
from tracklake.operators.quantiles import QUARTILES
from tracklake.schemas import AUDIO_FEATURES

# The cluster count is capped because centres are inlined in expressions and pivoted into columns.
MAX_CLUSTERS = 256

# Above this many centre coordinates, Spark's generated code is too large for the JVM to
# JIT-compile and runs ten times slower than NumPy.
MAX_INLINE_COORDINATES = 64

# Cluster profiles use the same mean aggregates as genre profiles.
PROFILE_MEANS = GENRE_MEANS


def collect_centers(
    table: DataFrame, features: Sequence[str] = AUDIO_FEATURES
) -> dict[int, list[float]]:
    """Collect the centres as a mapping from `cluster` label to z-scores, sorted by label."""
    rows = collect_bounded(table.select("cluster", *features), MAX_CLUSTERS)
    if not rows:
        raise InsufficientData("there are no cluster centres")
    return {label: center for label, *center in sorted(rows)}


def cluster_labels(table: DataFrame) -> list[int]:
    """Return the distinct `cluster` labels in ascending order."""
    rows = collect_bounded(table.select("cluster").distinct(), MAX_CLUSTERS)
    return sorted(row.cluster for row in rows)


def centers_table(
    spark: SparkSession, centers: Mapping[int, Point], features: Sequence[str]
) -> DataFrame:
    """Build a DataFrame of centres with one z-score column per feature, followed by `cluster`."""
    features_ddl = ", ".join(f"{identifier(name)} double" for name in features)
    rows = [(*center, label) for label, center in centers.items()]
    return create_small_df(spark, rows, f"{features_ddl}, cluster int")


def with_coordinates(points: DataFrame, dimensions: int) -> tuple[DataFrame, list[str]]:
    """Add one column per `vector` element and return the DataFrame and the new column names.

    Computing distances over non-nullable scalar columns generates several times less code.
    """
    columns = {
        f"_z{axis}": F.expr(f"coalesce(vector[{axis}], 0D)")
        for axis in range(dimensions)
    }
    return points.withColumns(columns), list(columns)


def assign_clusters(points: DataFrame, centers: Mapping[int, Point]) -> DataFrame:
    """Assign each `vector` to its nearest centre, adding `cluster` and `distance` columns.

    Ties go to the lowest label.
    """
    dimensions = len(next(iter(centers.values())))
    expanded_df, coordinate_cols = with_coordinates(points, dimensions)
    if len(centers) * dimensions <= MAX_INLINE_COORDINATES:
        nearest = nearest_center(coordinate_cols, centers)
    else:
        nearest = nearest_centers("vector", [centers])[0]
    return (
        expanded_df.withColumn("_nearest", nearest)
        .withColumns(
            {"cluster": col("_nearest.cluster"), "distance": sqrt("_nearest.squared")}
        )
        .drop("_nearest", *coordinate_cols)
    )


def cluster_counts(clustered_df: DataFrame) -> DataFrame:
    """Count the tracks in each cluster."""
    return clustered_df.groupBy("cluster").agg(count("*").alias("track_count"))


def cluster_profile(clustered_df: DataFrame) -> DataFrame:
    """Compute each cluster's size, mean popularity and audio feature means in original units."""
    agg_exprs = count_and_means(_profile_means(clustered_df), count="cluster_size")
    return clustered_df.groupBy("cluster").agg(*agg_exprs)


def observe_profile(
    df: DataFrame, labels: Sequence[int]
) -> tuple[DataFrame, Callable[[], DataFrame]]:
    """Return the observed DataFrame and a function that builds its `cluster_profile` after a write.

    Metrics are aggregated during the write, so tracks are read and assigned to clusters only once.
    """

    def build_metrics_sql(label: int) -> str:
        predicate = f"cluster = {label}"
        source_cols = _profile_means(df).values()
        means_sql = "".join(
            f", avg(if({predicate}, double({name}), NULL))" for name in source_cols
        )
        return f"array(double(count_if({predicate})){means_sql}) AS `{label}`"

    def build_profile() -> DataFrame:
        metrics = observation.get.items()
        rows = [
            (int(label), int(size), *means) for label, (size, *means) in metrics if size
        ]
        return create_small_df(
            df.sparkSession, rows, cluster_profile(df).schema.toDDL()
        )

    observation = Observation()
    return (
        df.observe(
            observation, *(F.expr(build_metrics_sql(label)) for label in labels)
        ),
        build_profile,
    )


def cluster_feature_means(
    clustered_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute each cluster's size and feature means, keeping the original feature names."""
    means = {name: name for name in map(identifier, features)}
    return clustered_df.groupBy("cluster").agg(
        *count_and_means(means, count="cluster_size")
    )


def feature_means_long(clustered_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the mean z-score (`value`) and the unscaled mean per cluster and feature."""
    row_exprs = (
        f"{string(name)} AS feature, avg(vector[{axis}]) AS value,"
        f" avg({identifier(name)}) AS original_mean"
        for axis, name in enumerate(features)
    )
    return aggregate_to_rows(clustered_df, row_exprs, by=["cluster"])


def unpivot_centers(centers: DataFrame) -> DataFrame:
    """Unpivot the centres into rows of `cluster`, `feature` and `value`."""
    return centers.unpivot("cluster", None, "feature", "value")


def center_box_stats(center_values: DataFrame) -> DataFrame:
    """Compute box plot statistics for each `feature`, using one `value` per cluster."""
    counts = center_values.selectExpr("feature AS series", "value", "1L AS weight")
    quartiles = counts.groupBy("series").agg(
        percentile("value", QUARTILES).alias("quartiles")
    )
    box_stats = whiskers_and_outliers(counts, quartiles)
    return box_stats.withColumnRenamed("series", "feature").drop(
        "track_count", "outlier_values"
    )


def transpose_profile(profile: DataFrame, labels: Sequence[int]) -> DataFrame:
    """Transpose a profile to one row per metric, with the i-th label's means in `cluster_i`."""

    def build_row_sql(metric: str) -> str:
        pivot_sql = ", ".join(
            f"max({identifier(metric)}) FILTER (WHERE cluster = {label}) AS cluster_{index}"
            for index, label in enumerate(labels)
        )
        return f"{string(metric)} AS metric, {pivot_sql}"

    return aggregate_to_rows(
        profile, map(build_row_sql, profile.drop("cluster", "cluster_size").columns)
    )


def segment_cluster_pivot(clustered_df: DataFrame, labels: Sequence[int]) -> DataFrame:
    """Count tracks per popularity segment, pivoting the i-th label into `cluster_i`."""
    require_columns(clustered_df, "popularity")
    pivot_exprs = {
        f"cluster_{index}": count_if(col("cluster") == label)
        for index, label in enumerate(labels)
    }
    counts = (
        segment_memberships(clustered_df)
        .groupBy("popularity_segment")
        .agg(*(expr.alias(name) for name, expr in pivot_exprs.items()))
    )
    return with_all_segments(counts, list(pivot_exprs)).drop("segment_no")


def genre_cluster_mix(clustered_df: DataFrame) -> DataFrame:
    """Compute the distribution of each genre's tracks across clusters."""
    stats_df = (
        clustered_df.where(is_non_empty(col("track_genre")))
        .groupBy("track_genre", "cluster")
        .agg(*count_and_means({"avg_popularity": "popularity"}))
    )
    share = col("track_count") / F.sum("track_count").over(
        Window.partitionBy("track_genre")
    )
    return stats_df.select(
        "track_genre",
        "cluster",
        "track_count",
        share.alias("genre_share"),
        "avg_popularity",
    )


def _profile_means(df: DataFrame) -> dict[str, str]:
    return {
        name: source for name, source in PROFILE_MEANS.items() if source in df.columns
    }
