"""Top-N rankings, row numbering and percentage breakdowns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, row_number, when

from tracklake.functions.columns import (
    MEMBER_SEPARATOR,
    is_non_empty,
    percentage,
    split_names,
    stable_bucket,
)
from tracklake.operators.aggregates import artist_credits, with_all_segments


def top_rows(df: DataFrame, order_by: Sequence[str | Column], count: int) -> DataFrame:
    """Return the top `count` rows with a 1-based `rank_no`. `order_by` must break all ties.

    Each task keeps only its local top rows, which avoids a global sort. The unpartitioned window
    runs after the limit, so it processes at most `count` rows.
    """
    rank = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(count).select(rank.alias("rank_no"), "*")


def add_row_numbers(df: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Add a deterministic, consecutive, 0-based `number` column. `key` must be unique.

    Rows are numbered within hash buckets. Only the bucket counts are shuffled to a single
    partition, to compute each bucket's offset.
    """
    bucketed = df.withColumn("_bucket", stable_bucket(col(key), num_buckets))
    offset = F.sum("count").over(Window.orderBy("_bucket")) - col("count")
    offsets = (
        bucketed.groupBy("_bucket").count().select("_bucket", offset.alias("_before"))
    )
    row_index = row_number().over(Window.partitionBy("_bucket").orderBy(key)) - 1
    numbered = bucketed.join(offsets, "_bucket").withColumn(
        "number", col("_before") + row_index
    )
    return numbered.drop("_bucket", "_before")


def top_tracks(tracks: DataFrame, count: int) -> DataFrame:
    """Return the most popular tracks, sorting nulls last and breaking ties by lowest id."""
    return top_rows(tracks, [desc("popularity"), "id"], count)


def top_artists(artist_table: DataFrame, count: int = 15) -> DataFrame:
    """Return the artists with the most tracks in a gold artist table."""
    counts = artist_table.select("artists", "track_count")
    return top_rows(counts, [desc("track_count"), "artists"], count)


def frequent_artists(tracks: DataFrame, count: int = 10) -> DataFrame:
    """Return the most credited artists, counting each artist in a collaboration separately."""
    artists = artist_credits(tracks.select("artists")).select(
        explode(split_names(col("artists"), MEMBER_SEPARATOR)).alias("artist")
    )
    counts = (
        artists.where(is_non_empty(col("artist")))
        .groupBy("artist")
        .agg(F.count("*").alias("track_count"))
    )
    return top_rows(counts, [desc("track_count"), "artist"], count)


def releases_by_year(year_table: DataFrame) -> DataFrame:
    """Return the track count per year from a gold year table, oldest first."""
    return year_table.select("release_year", "track_count").orderBy("release_year")


def segment_share(segment_table: DataFrame) -> DataFrame:
    """Return each popularity segment's percentage of all tracks that have a segment."""
    counts = segment_table.select("popularity_segment", "track_count")
    shares = _with_share(with_all_segments(counts, ["track_count"])).orderBy(
        "segment_no"
    )
    return shares.select("segment_no", "popularity_segment", "track_count", "share_pct")


def explicit_share(tracks: DataFrame) -> DataFrame:
    """Return the count and percentage of explicit and non-explicit tracks, ignoring nulls."""
    label = when(col("explicit"), "Explicit").otherwise("Non-Explicit")
    counts = (
        tracks.dropna(subset="explicit")
        .groupBy("explicit")
        .agg(label.alias("label"), F.count("*").alias("track_count"))
    )
    return _with_share(counts)


def _with_share(counts: DataFrame) -> DataFrame:
    """Add `share_pct` to per-group track counts. Expects a small, fixed number of groups."""
    total = F.sum("track_count").over(Window.partitionBy())
    return counts.withColumn("share_pct", percentage(col("track_count"), total))
