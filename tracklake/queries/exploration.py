"""Exploratory data analysis queries, one per section of the analysis."""

from pyspark.sql import DataFrame, SparkSession

from tracklake.operators import distributions, profile, ranking, words
from tracklake.queries import inputs
from tracklake.schemas import AUDIO_FEATURES
from tracklake.sources.scratch import materialize


def table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize silver's shape, and each column's data type and missing values."""
    return profile.table_summary(inputs.silver(spark, data_dir))


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the silver columns with missing values, by descending missing count."""
    return profile.missing_values(inputs.silver(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles for each numeric silver column."""
    tracks = inputs.silver(spark, data_dir)
    return profile.describe_numeric(
        materialize(tracks.select(profile.numeric_columns(tracks)))
    )


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of popularity, duration and the audio features in a single pass."""
    columns = ["popularity", "duration_ms", *AUDIO_FEATURES]
    return profile.approx_quartiles(inputs.silver(spark, data_dir), columns)


def popularity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tracks in 30 equal-width popularity bins."""
    return distributions.popularity_histogram(inputs.silver(spark, data_dir))


def popularity_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the density curve that overlays the popularity histogram."""
    return distributions.popularity_density(inputs.silver(spark, data_dir))


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tracks in 50 equal-width bins of duration in minutes."""
    return distributions.duration_histogram(inputs.silver(spark, data_dir))


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the audio features."""
    return profile.correlation_matrix(inputs.silver(spark, data_dir), AUDIO_FEATURES)


def explicit_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of popularity for explicit and non-explicit tracks."""
    return distributions.explicit_box_stats(inputs.silver(spark, data_dir))


def explicit_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and percentage of explicit and non-explicit tracks."""
    return ranking.explicit_share(inputs.silver(spark, data_dir))


def frequent_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most credited artists, counting every artist in a collaboration."""
    return ranking.frequent_artists(inputs.silver(spark, data_dir))


def genre_word_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute word cloud weights for the words in track genres."""
    return words.word_frequency(inputs.silver(spark, data_dir), "track_genre")


def genre_phrase_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute word cloud weights for genre terms, preserving phrases and normalizing plurals."""
    return words.phrase_frequency(inputs.silver(spark, data_dir), "track_genre")


def label_phrase_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute phrase weights for free-text genres, which contain many plurals and noise words."""
    return words.phrase_frequency(
        inputs.table(spark, data_dir, "genre_labels"), "track_genre"
    )
