"""Gold-layer aggregates: tracks summarised by artist, year, genre and popularity.

Each is a single group-by with partial aggregation, so a skewed artist or genre key shuffles only
one row per map task. Means ignore nulls, and are null for a group with no values.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    desc,
    explode,
    expr,
    posexplode,
)

from tracklake.frames import require_columns, create_small_df
from tracklake.functions.columns import is_non_empty
from tracklake.functions.segments import SEGMENTS, popularity_segment
from tracklake.operators.clean import latest_listings

# The means reported by each table, as a mapping from output column to silver source column.
ARTIST_MEANS = {
    "avg_popularity": "popularity",
    "avg_duration": "duration_min",
    "avg_danceability": "danceability",
    "avg_energy": "energy",
    "avg_acousticness": "acousticness",
    "explicit_track_ratio": "explicit",
}
YEAR_MEANS = {
    "avg_popularity": "popularity",
    "avg_duration": "duration_min",
    "avg_danceability": "danceability",
    "avg_energy": "energy",
    "avg_acousticness": "acousticness",
    "avg_valence": "valence",
    "explicit_ratio": "explicit",
}
GENRE_MEANS = {
    "avg_popularity": "popularity",
    "avg_danceability": "danceability",
    "avg_energy": "energy",
    "avg_acousticness": "acousticness",
    "avg_valence": "valence",
    "avg_tempo": "tempo",
}
SEGMENT_MEANS = {
    "avg_danceability": "danceability",
    "avg_energy": "energy",
    "avg_acousticness": "acousticness",
    "avg_valence": "valence",
    "avg_tempo": "tempo",
    "explicit_ratio": "explicit",
}


def count_and_means(
    means: Mapping[str, str], count: str = "track_count"
) -> list[Column]:
    """Build aggregate expressions for the row count and means. Booleans are averaged as 0 or 1."""
    averages = [
        expr(f"avg(double({source})) AS {name}") for name, source in means.items()
    ]
    return [F.count("*").alias(count), *averages]


def artist_credits(tracks: DataFrame) -> DataFrame:
    """Explode each track's artist list into one row per non-empty name, keeping duplicates.

    `artists` becomes the name, and `credit_no` is its 1-based position in the list.
    """
    other_columns = [name for name in tracks.columns if name != "artists"]
    credits = tracks.select(
        *other_columns, posexplode("artists").alias("credit_no", "artists")
    )
    return credits.where(is_non_empty(col("artists"))).withColumn(
        "credit_no", credits.credit_no + 1
    )


def genre_memberships(tracks: DataFrame) -> DataFrame:
    """Return one row per track and non-empty genre, with the genre in `genres`.

    Genres come from the `genres` array column if present, otherwise from `track_genre`.
    """
    if "genres" in tracks.columns:
        genre = explode("genres")
    else:
        require_columns(tracks, "track_genre")
        genre = col("track_genre")
    return tracks.withColumn("genres", genre).where(is_non_empty(col("genres")))


def year_memberships(tracks: DataFrame) -> DataFrame:
    """Return the tracks with a non-null `release_year`."""
    return tracks.where(col("release_year").isNotNull())


def segment_memberships(tracks: DataFrame, include_lowest: bool = False) -> DataFrame:
    """Add the `popularity_segment` label, dropping tracks that fall in no segment."""
    segment = popularity_segment(col("popularity"), include_lowest)
    return tracks.withColumn("popularity_segment", segment).dropna(
        subset="popularity_segment"
    )


def with_all_segments(by_segment: DataFrame, count_columns: list[str]) -> DataFrame:
    """Add rows for missing segments and return all five, ordered by a new `segment_no` column.

    `by_segment` must have at most one row per segment. Nulls in `count_columns` are filled with 0.
    """
    segments = create_small_df(
        by_segment.sparkSession,
        [(number, segment.label) for number, segment in enumerate(SEGMENTS, start=1)],
        "segment_no int, popularity_segment string",
    )
    joined = segments.join(broadcast(by_segment), "popularity_segment", "left")
    return joined.fillna(0, count_columns).orderBy("segment_no")


def release_column(tracks: DataFrame) -> str:
    """Return the name of the column to order releases by.

    Uses `release_year` when dates are strings, because mixed formats do not sort correctly.
    """
    return (
        "release_year"
        if ("release_date", "string") in tracks.dtypes
        else "release_date"
    )


def artist_popularity(tracks: DataFrame) -> DataFrame:
    """Aggregate track count, `ARTIST_MEANS` and release range by artist, most tracks first."""
    release = release_column(tracks)
    require_columns(tracks, "artists", release, *ARTIST_MEANS.values())
    return (
        artist_credits(tracks)
        .groupBy("artists")
        .agg(
            *count_and_means(ARTIST_MEANS),
            F.min(release).alias("earliest_release"),
            F.max(release).alias("latest_release"),
        )
        .orderBy(desc("track_count"), "artists")
    )


def year_trends(tracks: DataFrame) -> DataFrame:
    """Aggregate track count and `YEAR_MEANS` by non-null release year, oldest first."""
    require_columns(tracks, "release_year", *YEAR_MEANS.values())
    return (
        year_memberships(tracks)
        .groupBy("release_year")
        .agg(*count_and_means(YEAR_MEANS))
        .orderBy("release_year")
    )


def genre_analysis(tracks: DataFrame) -> DataFrame:
    """Aggregate track count and `GENRE_MEANS` by genre, most tracks first."""
    require_columns(tracks, *GENRE_MEANS.values())
    return (
        genre_memberships(tracks)
        .groupBy("genres")
        .agg(*count_and_means(GENRE_MEANS))
        .orderBy(desc("track_count"), "genres")
    )


def genre_analysis_all_listings(raw: DataFrame) -> DataFrame:
    """Aggregate a raw export by genre, counting each track under every genre it was listed in.

    Deduplication keeps only a track's latest genre; `kept_count` is the number of tracks left in
    the genre after that step. All other values come from the track's latest row.
    """
    latest = latest_listings(raw).select(
        "track_id", "track_genre", *GENRE_MEANS.values()
    )
    track_genres = genre_memberships(raw).select("track_id", "genres").distinct()
    track_count, *means = count_and_means(GENRE_MEANS)
    kept_count = count_if(col("genres") == col("track_genre")).alias("kept_count")
    return (
        track_genres.join(latest, "track_id")
        .groupBy("genres")
        .agg(track_count, kept_count, *means)
    )


def popularity_segments(tracks: DataFrame, include_lowest: bool = False) -> DataFrame:
    """Aggregate track count and `SEGMENT_MEANS` by popularity segment, lowest first.

    All five segments are returned, including empty ones.
    """
    require_columns(tracks, "popularity", *SEGMENT_MEANS.values())
    by_segment = (
        segment_memberships(tracks, include_lowest)
        .groupBy("popularity_segment")
        .agg(*count_and_means(SEGMENT_MEANS))
    )
    return with_all_segments(by_segment, ["track_count"]).drop("segment_no")
