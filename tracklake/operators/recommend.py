"""Audio similarity recommendations for a single track, popular tracks and batches of requests."""

import math

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    expr,
    first,
    lit,
    posexplode,
    sqrt,
    struct,
    when,
)

from tracklake.frames import require_columns
from tracklake.functions.columns import is_non_empty, stable_bucket, stable_uniform
from tracklake.functions.geometry import Point, similarity, squared_distance
from tracklake.operators.cells import CellIndex
from tracklake.operators.joins import salted_lookup
from tracklake.operators.neighbors import nearest_neighbors
from tracklake.operators.ranking import add_row_numbers, top_rows, top_tracks
from tracklake.operators.scaling import Catalogue
from tracklake.sources.scratch import materialize
from tracklake.sources.tables import filter_by_keys

SEED = 42
SIMILAR_COUNT = 5
POPULAR_SEEDS = 1000
MIN_TRACKS_TO_RECOMMEND = 100

# Placeholder used when the catalogue has no `name` or `artists` column.
UNKNOWN = "Unknown"

# Minimum count and target size of the hash buckets used to number tracks for random sampling.
MIN_BUCKETS = 64
TRACKS_PER_BUCKET = 1_000_000


def with_display_columns(tracks: DataFrame) -> DataFrame:
    """Add placeholder `name` and `artists` columns if they are missing."""
    placeholders = {"name": lit(UNKNOWN), "artists": array(lit(UNKNOWN))}
    return tracks.withColumns(
        {c: v for c, v in placeholders.items() if c not in tracks.columns}
    )


def with_similarity(tracks: DataFrame, point: Point) -> DataFrame:
    """Add the Euclidean `distance` from `vector` to `point` and the derived `similarity_score`."""
    coordinates = [f"vector[{axis}]" for axis in range(len(point))]
    with_distance = tracks.withColumn(
        "distance", sqrt(squared_distance(coordinates, point))
    )
    return with_distance.withColumn("similarity_score", similarity(col("distance")))


def most_popular(catalogue: Catalogue) -> Row:
    """Return the most popular track in the catalogue."""
    catalogue.require(1, "a similarity search")
    return top_tracks(catalogue.tracks, 1).first()


def similar_tracks(
    catalogue: Catalogue,
    track_id: str | None = None,
    count: int = SIMILAR_COUNT,
    seed: int = SEED,
) -> DataFrame:
    """Find the `count` nearest neighbours of a seed track in a single scan.

    If `track_id` is None or not in the catalogue, a random track is sampled using `seed`. The
    `seed_` columns identify the track that was used.
    """
    catalogue.require(1, "a similarity search")
    tracks = with_display_columns(catalogue.tracks).select(
        "id", "name", "artists", "vector"
    )
    seed_row = (
        tracks.where(col("id") == lit(track_id)).first()
        or tracks.orderBy(stable_uniform(col("id"), seed)).first()
    )
    scored = with_similarity(
        tracks.where(col("id") != seed_row.id), seed_row.vector
    ).drop("vector")
    return top_rows(scored, ["distance", "id"], count).select(
        lit(seed_row.id).alias("seed_id"),
        lit(seed_row.name).cast("string").alias("seed_name"),
        lit(seed_row.artists)
        .cast(tracks.schema["artists"].dataType)
        .alias("seed_artists"),
        "rank_no",
        "id",
        "name",
        "artists",
        "similarity_score",
    )


def popular_pairs(
    catalogue: Catalogue, columns: list[str], num_seeds: int, count: int
) -> DataFrame:
    """Pair each of the `num_seeds` most popular tracks with its `count` nearest neighbours.

    Each row has `rank_no`, `distance`, and `seed` and `neighbor` structs of `id` plus `columns`.
    """
    catalogue.require(MIN_TRACKS_TO_RECOMMEND, "recommending")
    tracks = with_display_columns(catalogue.tracks)
    require_columns(tracks, "popularity", *columns)
    details = tracks.select(
        "id", "popularity", "vector", struct("id", *columns).alias("seed")
    )
    seed_tracks = materialize(
        top_tracks(details, num_seeds).withColumn("n", lit(count))
    )
    # Materialize the pairs so Spark has size statistics and can broadcast them if small enough.
    pairs = materialize(nearest_neighbors(seed_tracks, catalogue))
    return (
        details.selectExpr("id AS neighbor_id", "seed AS neighbor")
        .join(pairs, "neighbor_id")
        .join(seed_tracks.select("id", "seed"), "id")
        .select("rank_no", "distance", "seed", "neighbor")
    )


def track_recommendations(
    catalogue: Catalogue, num_seeds: int = POPULAR_SEEDS, count: int = SIMILAR_COUNT
) -> DataFrame:
    """Return an array of similar tracks, nearest first, for each of the most popular tracks."""
    pairs = popular_pairs(catalogue, ["name", "artists"], num_seeds, count)
    return pairs.groupBy(col("seed.id").alias("track_id")).agg(
        first("seed.name").alias("track_name"),
        first("seed.artists").alias("track_artists"),
        expr(
            "sort_array(collect_list(struct(rank_no, neighbor))).neighbor AS similar_tracks"
        ),
    )


def recommendation_overlap(
    catalogue: Catalogue, num_seeds: int = POPULAR_SEEDS, count: int = SIMILAR_COUNT
) -> DataFrame:
    """Count recommendations matching the seed's genre, artists or features, per seed genre."""
    features = catalogue.scaler.features
    pairs = popular_pairs(
        catalogue, ["track_genre", "artists", *features], num_seeds, count
    )
    seed, neighbor = col("seed"), col("neighbor")
    same_genre = is_non_empty(seed.track_genre) & (
        seed.track_genre == neighbor.track_genre
    )
    same_artists = (seed.artists != array(lit(""))) & (seed.artists == neighbor.artists)
    seed_audio, neighbor_audio = (
        array([t[name] for name in features]) for t in (seed, neighbor)
    )
    return pairs.groupBy(coalesce(seed.track_genre, lit("")).alias("track_genre")).agg(
        count_if(col("rank_no") == 1).alias("seed_count"),
        F.count("*").alias("pair_count"),
        count_if(same_genre).alias("same_genre"),
        count_if(same_artists).alias("same_artists"),
        count_if(seed_audio == neighbor_audio).alias("same_audio"),
        avg(similarity(col("distance"))).alias("avg_similarity"),
    )


def recommend_for_requests(
    requests: DataFrame, catalogue: Catalogue, index: CellIndex | None = None
) -> DataFrame:
    """Return one row per `request_id` with its `track_id` and an array of `similar` tracks.

    Entries have an `id` and a `similarity_score` and are sorted nearest first. The array is null
    if the track is not in the catalogue. The search runs only once per distinct track.
    """
    count_sql = f"greatest(coalesce(n_recommendations, {SIMILAR_COUNT}), 0) AS n"
    deduped = materialize(
        requests.selectExpr("request_id", "track_id", count_sql).distinct()
    )
    max_counts = deduped.groupBy(col("track_id").alias("id")).agg(F.max("n").alias("n"))
    vectors = filter_by_keys(
        catalogue.tracks.select("id", "vector"), max_counts.select("id")
    )
    seed_tracks = materialize(vectors.join(max_counts, "id"))
    entry = struct(
        col("neighbor_id").alias("id"),
        similarity(col("distance")).alias("similarity_score"),
    )
    ranked = nearest_neighbors(seed_tracks, catalogue, index).select(
        "id", struct("rank_no", entry.alias("entry")).alias("ranked")
    )
    # Union in the seed ids so that a seed without neighbours gets an empty array.
    neighbors_by_track = (
        ranked.unionByName(seed_tracks.select("id"), allowMissingColumns=True)
        .groupBy(col("id").alias("track_id"))
        .agg(expr("sort_array(collect_list(ranked)).entry AS similar"))
    )
    responses = salted_lookup(
        deduped, neighbors_by_track, ["track_id"], spread_by="request_id"
    )
    return responses.selectExpr(
        "request_id",
        "track_id",
        "slice(similar, 1, least(n, array_size(similar))) AS similar",
    )


def explode_recommendations(responses: DataFrame) -> DataFrame:
    """Explode responses into one row per request and recommended track."""
    return responses.select("*", posexplode("similar")).selectExpr(
        "request_id",
        "track_id AS seed_id",
        "pos + 1 AS rank_no",
        "col.id",
        "col.similarity_score",
    )


def unmatched_requests(responses: DataFrame, tracks: DataFrame) -> DataFrame:
    """Return unmatched requests with a `reason`: missing id, unknown id or incomplete features."""
    unmatched = responses.where("similar IS NULL").select("request_id", "track_id")
    known_ids = tracks.selectExpr("id AS track_id", "true AS known")
    reason = (
        when(col("known"), "incomplete")
        .when(is_non_empty(col("track_id")), "unknown")
        .otherwise("missing")
    )
    joined = salted_lookup(unmatched, known_ids, ["track_id"], spread_by="request_id")
    return joined.select("request_id", "track_id", reason.alias("reason"))


def resolve_seeds(
    requests: DataFrame, tracks: DataFrame, seed: int = SEED
) -> DataFrame:
    """Look up each request's seed track, using a random track if the id is missing or unknown.

    Sampling is uniform and deterministic across runs. `tracks` should be materialized.
    """
    tracks = with_display_columns(tracks).selectExpr(
        "id AS seed_id", "name AS seed_name", "artists AS seed_artists"
    )
    deduped = requests.selectExpr("request_id", "track_id AS requested_id").distinct()
    track_lookup = tracks.withColumn("requested_id", col("seed_id"))
    joined = materialize(
        salted_lookup(
            deduped, track_lookup, ["requested_id"], spread_by="request_id"
        ).selectExpr(
            "request_id",
            "requested_id",
            "seed_id IS NOT NULL AS found",
            *tracks.columns,
        )
    )

    num_tracks = max(1, tracks.count())
    num_buckets = max(MIN_BUCKETS, math.ceil(num_tracks / TRACKS_PER_BUCKET))
    fallbacks = materialize(
        joined.where("NOT found")
        .drop(*tracks.columns)
        .withColumn("number", stable_bucket(col("request_id"), num_tracks, seed))
        .join(
            add_row_numbers(tracks.select("seed_id"), "seed_id", num_buckets),
            "number",
            "left",
        )
    )
    details = filter_by_keys(tracks, fallbacks.select("seed_id"))
    enriched_fallbacks = fallbacks.join(details, "seed_id", "left")
    return joined.where("found").union(enriched_fallbacks.select(joined.columns))
