"""Queries for the gold aggregates and the chart data derived directly from them."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tracklake.operators import aggregates, ranking, tiers
from tracklake.plans.bundles import export_bundle
from tracklake.plans.gold import AGGREGATES
from tracklake.queries import inputs
from tracklake.sources.exports import read_csv_export
from tracklake.sources.scratch import materialize


def artist_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate track count, popularity and audio features by artist."""
    return aggregates.artist_popularity(inputs.silver(spark, data_dir))


def year_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the export by release year. All of its tracks use the placeholder year."""
    return aggregates.year_trends(inputs.silver(spark, data_dir))


def genre_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate track count, popularity and audio features by each track's last listed genre."""
    return aggregates.genre_analysis(inputs.silver(spark, data_dir))


def genre_analysis_all_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate by genre, counting each track under every genre it was listed in."""
    return aggregates.genre_analysis_all_listings(
        inputs.table(spark, data_dir, "raw_tracks")
    )


def popularity_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate track count and audio features for the five popularity segments."""
    return aggregates.popularity_segments(inputs.silver(spark, data_dir))


def dated_artist_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the dated catalogue by artist, including earliest and latest release years."""
    return aggregates.artist_popularity(inputs.load_dated_tracks(spark, data_dir))


def dated_year_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate release count, popularity and audio features by year for the dated catalogue."""
    return aggregates.year_trends(inputs.load_dated_tracks(spark, data_dir))


def dated_genre_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the dated catalogue by genre, where each track has an array of genres."""
    return aggregates.genre_analysis(inputs.load_dated_tracks(spark, data_dir))


def top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 artists by track count."""
    return ranking.top_artists(artist_popularity(spark, data_dir))


def releases_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dated tracks released in each year."""
    return ranking.releases_by_year(dated_year_trends(spark, data_dir))


def segment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the track count and percentage share of each popularity segment."""
    return ranking.segment_share(popularity_segments(spark, data_dir))


@inputs.empty_if_insufficient(
    "artists string, track_count long, scaled_count double, cluster int"
)
def artist_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster artists into five tiers by track count."""
    track_counts = artist_popularity(spark, data_dir).select("artists", "track_count")
    return tiers.artist_tiers(materialize(track_counts))


def build_gold_aggregates(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Build the four gold aggregates from one materialized projection of the silver tracks."""
    metric_columns = {**aggregates.YEAR_MEANS, **aggregates.GENRE_MEANS}.values()
    dimension_columns = ("artists", "track_genre", "release_date", "release_year")
    tracks = materialize(
        inputs.silver(spark, data_dir).select(*dimension_columns, *metric_columns)
    )
    return {name: aggregate(tracks) for name, aggregate in AGGREGATES.items()}


def gold_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the four gold aggregates to CSV and read back their common metrics."""
    gold_tables = build_gold_aggregates(spark, data_dir)
    paths = export_bundle(inputs.create_scratch_lake(spark), gold_tables)
    exported_dfs = (
        read_csv_export(spark, paths[name], df.schema).select(
            lit(name).alias("table_name"),
            col(df.columns[0]).cast("string").alias("row_key"),
            "track_count",
            "avg_danceability",
            "avg_energy",
            "avg_acousticness",
        )
        for name, df in gold_tables.items()
    )
    return reduce(DataFrame.union, exported_dfs)
