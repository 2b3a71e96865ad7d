"""Clean and deduplicate raw rows into one record per track."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, year
from pyspark.sql.types import DoubleType, FloatType, StringType

from tracklake.frames import require_columns
from tracklake.functions.columns import ARTIST_SEPARATOR, duration_minutes, split_names
from tracklake.functions.dates import release_year
from tracklake.functions.sql_text import identifier
from tracklake.operators.dedupe import keep_first, keep_last

# Default for album tracks whose source has no release date column.
DEFAULT_RELEASE_DATE = "2020-01-01"


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null so that averages skip missing values instead of returning NaN."""
    replacements = {
        field.name: expr(f"nanvl({identifier(field.name)}, NULL)")
        for field in df.schema
        if isinstance(field.dataType, (DoubleType, FloatType))
    }
    return df.withColumns(replacements)


def latest_listings(raw_df: DataFrame) -> DataFrame:
    """Deduplicate an export into bronze rows, keeping the last row per non-null `track_id`."""
    valid_df = raw_df.where(col("track_id").isNotNull())
    return nan_to_null(keep_last(valid_df, ["track_id"], ["row_no"]))


def with_canonical_column(
    tracks: DataFrame, source_col: str, target_col: str
) -> DataFrame:
    """Copy a column to its canonical name, unless the target exists or the source is missing."""
    if target_col in tracks.columns or source_col not in tracks.columns:
        return tracks
    return tracks.withColumn(target_col, col(source_col))


def with_duration_minutes(tracks: DataFrame) -> DataFrame:
    """Add `duration_min` if the `duration_ms` column exists."""
    if "duration_ms" not in tracks.columns:
        return tracks
    return tracks.withColumn("duration_min", duration_minutes(col("duration_ms")))


def with_artist_list(tracks: DataFrame, separator: str = ARTIST_SEPARATOR) -> DataFrame:
    """Split `artists` into an array if it is a string column."""
    if not _is_string_column(tracks, "artists"):
        return tracks
    return tracks.withColumn("artists", split_names(col("artists"), separator))


def with_release_year(tracks: DataFrame, max_year: int | None = None) -> DataFrame:
    """Derive `release_year` from `release_date`; album tracks without that column get a default."""
    if _is_string_column(tracks, "release_date"):
        return tracks.withColumn(
            "release_year", release_year(col("release_date"), max_year)
        )
    if "release_date" not in tracks.columns:
        if "album_name" not in tracks.columns:
            return tracks
        default_date = lit(DEFAULT_RELEASE_DATE).cast("timestamp_ntz")
        tracks = tracks.withColumn("release_date", default_date)
    return tracks.withColumn("release_year", year("release_date"))


def clean_columns(
    tracks: DataFrame,
    artist_separator: str = ARTIST_SEPARATOR,
    max_year: int | None = None,
) -> DataFrame:
    """Derive the silver columns, skipping any whose source column is missing.

    This is the only cleaning that bronze data needs. It is idempotent, drops no rows and does
    not shuffle, so it also works on streaming DataFrames.
    """
    tracks = with_canonical_column(nan_to_null(tracks), "track_id", "id")
    tracks = with_duration_minutes(tracks)
    tracks = with_artist_list(tracks, artist_separator)
    tracks = with_release_year(tracks, max_year)
    return with_canonical_column(tracks, "track_name", "name")


def clean_tracks(
    tracks: DataFrame,
    order: str = "row_no",
    artist_separator: str = ARTIST_SEPARATOR,
    max_year: int | None = None,
) -> DataFrame:
    """Deduplicate and clean tracks, keeping the first row by `order` for each non-null id."""
    tracks = with_canonical_column(tracks, "track_id", "id")
    require_columns(tracks, "id", order)
    deduped_df = keep_first(tracks.where(col("id").isNotNull()), ["id"], [order])
    return clean_columns(deduped_df, artist_separator, max_year)


def _is_string_column(tracks: DataFrame, name: str) -> bool:
    return name in tracks.columns and isinstance(
        tracks.schema[name].dataType, StringType
    )
