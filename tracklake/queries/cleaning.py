"""Queries for the cleaned tracks, their exports, and the individual cleaning steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tracklake.functions.dates import release_year
from tracklake.functions.segments import popularity_segment
from tracklake.operators import aggregates, clean
from tracklake.operators.dedupe import keep_first
from tracklake.plans.silver import SILVER_EXPORT, publish_silver
from tracklake.queries import inputs
from tracklake.schemas import SILVER_TRACKS
from tracklake.sources import exports


def silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish silver from the typed export and read it back."""
    lake = inputs.create_scratch_lake(spark)
    publish_silver(lake, inputs.silver(spark, data_dir))
    return lake.silver.read()


def dated_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dated tracks, deduplicated by id, with duration in minutes and release year."""
    return inputs.load_dated_tracks(spark, data_dir)


def silver_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cleaned tracks to CSV and read them back."""
    export_dir = inputs.create_scratch_lake(spark).export(SILVER_EXPORT)
    path = exports.export_csv(inputs.silver(spark, data_dir), export_dir)
    return exports.read_csv_export(spark, path, SILVER_TRACKS)


def silver_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cleaned tracks to JSON and read them back."""
    export_dir = inputs.create_scratch_lake(spark).export(SILVER_EXPORT)
    path = exports.export_json(inputs.silver(spark, data_dir), export_dir)
    return exports.read_json_export(spark, path, SILVER_TRACKS)


def release_year_parse(
    spark: SparkSession, data_dir: str, max_year: int = inputs.CURRENT_YEAR
) -> DataFrame:
    """Parse the year from each row's release date."""
    year = release_year(col("release_date"), max_year)
    dated_tracks = inputs.table(spark, data_dir, "dated_tracks")
    return dated_tracks.select("row_no", "release_date", year.alias("release_year"))


def track_artist_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bridge table between tracks and their credited artists."""
    credits = aggregates.artist_credits(
        inputs.silver(spark, data_dir).select("id", "artists")
    )
    return credits.withColumnRenamed("artists", "artist")


def track_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bridge table between the dated tracks and their non-empty genres."""
    return aggregates.genre_memberships(
        inputs.load_dated_tracks(spark, data_dir).select("id", "genres")
    )


def first_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw export, keeping each track's first row (bronze keeps the last)."""
    raw = inputs.table(spark, data_dir, "raw_tracks").dropna(subset="track_id")
    return clean.nan_to_null(keep_first(raw, ["track_id"], ["row_no"]))


def canonical_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's track id and title under the canonical column names."""
    raw = inputs.table(spark, data_dir, "raw_tracks").select(
        "row_no", "track_id", "track_name"
    )
    return clean.with_canonical_column(
        clean.with_canonical_column(raw, "track_id", "id"), "track_name", "name"
    )


def duration_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each raw row's duration to minutes."""
    raw = inputs.table(spark, data_dir, "raw_tracks")
    return clean.with_duration_minutes(raw.select("row_no", "duration_ms"))


def split_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each raw row's artists into an array."""
    raw = inputs.table(spark, data_dir, "raw_tracks")
    return clean.with_artist_list(raw.select("row_no", "artists"))


def release_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the placeholder release date and year to the raw export, which has no dates."""
    raw = inputs.table(spark, data_dir, "raw_tracks")
    return clean.with_release_year(raw.select("row_no", "album_name"))


def popularity_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track's popularity segment, or null if none matches."""
    segment = popularity_segment(col("popularity")).alias("popularity_segment")
    return inputs.silver(spark, data_dir).select("id", "popularity", segment)
