"""Audio similarity and track recommendation queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tracklake.operators import neighbors, ranking, recommend
from tracklake.operators.recommend import POPULAR_SEEDS, SIMILAR_COUNT
from tracklake.operators.scaling import complete_cases
from tracklake.plans import gold
from tracklake.plans.requests import answer_request_table
from tracklake.queries import inputs
from tracklake.schemas import AUDIO_FEATURES
from tracklake.sources.scratch import materialize


def top_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 1,000 most popular complete tracks, used as recommendation seeds."""
    tracks = complete_cases(inputs.silver(spark, data_dir))
    return ranking.top_tracks(
        tracks.select("id", "name", "artists", "popularity"), POPULAR_SEEDS
    )


@inputs.empty_if_insufficient(
    "seed_id string, seed_name string, seed_artists array<string>, rank_no int,"
    " id string, name string, artists array<string>, similarity_score double"
)
def similar_tracks(
    spark: SparkSession,
    data_dir: str,
    *,
    track_id: str | None = None,
    count: int = SIMILAR_COUNT
) -> DataFrame:
    """Return the tracks most similar to `track_id`, which defaults to the most popular track."""
    catalogue = inputs.catalogue(spark, data_dir, "name", "artists", "popularity")
    if track_id is None:
        track_id = recommend.most_popular(catalogue).id
    return recommend.similar_tracks(catalogue, track_id, count)


@inputs.empty_if_insufficient("id string, distance double, similarity_score double")
def similarity_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each complete track's distance and similarity to the most popular one."""
    catalogue = inputs.catalogue(spark, data_dir, "popularity")
    scored = recommend.with_similarity(
        catalogue.tracks, recommend.most_popular(catalogue).vector
    )
    return scored.select("id", "distance", "similarity_score")


def top_track_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbors, with distances, of the 1,000 most popular tracks."""
    catalogue = inputs.catalogue(spark, data_dir, "popularity")
    seeds = ranking.top_tracks(catalogue.tracks, POPULAR_SEEDS).select("id", "vector")
    materialized_seeds = materialize(seeds.withColumn("n", lit(SIMILAR_COUNT)))
    return neighbors.nearest_neighbors(materialized_seeds, catalogue)


@inputs.empty_if_insufficient(
    "track_id string, track_name string, track_artists array<string>,"
    " similar_tracks array<struct<id: string, name: string, artists: array<string>>>"
)
def track_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table of five recommendations for each of the 1,000 most popular tracks."""
    tracks = inputs.load_complete_tracks(
        spark, data_dir, "name", "artists", "popularity"
    )
    return inputs.build_gold_table(tracks, gold.RECOMMENDATIONS, gold.RECOMMENDATIONS)


@inputs.empty_if_insufficient(
    "track_genre string, seed_count long, pair_count long, same_genre long, same_artists long,"
    " same_audio long, avg_similarity double"
)
def recommendation_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per genre, recommendations sharing their seed's genre, artists or audio features."""
    catalogue = inputs.catalogue(
        spark, data_dir, "track_genre", "artists", "popularity"
    )
    return recommend.recommendation_overlap(catalogue)


def track_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each request's seed track, falling back to a random track if it is unknown."""
    tracks = materialize(inputs.silver(spark, data_dir).select("id", "name", "artists"))
    return recommend.resolve_seeds(
        inputs.table(spark, data_dir, "similar_requests"), tracks
    )


def request_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the similar tracks for each request, one row per recommendation."""
    tracks = materialize(inputs.silver(spark, data_dir).select("id", *AUDIO_FEATURES))
    requests = inputs.table(spark, data_dir, "similar_requests")
    return recommend.explode_recommendations(
        answer_request_table(inputs.create_scratch_lake(spark), requests, tracks)
    )


def all_track_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five exact nearest neighbors of every complete track."""
    return neighbors.all_neighbors(inputs.catalogue(spark, data_dir), SIMILAR_COUNT)


def approx_track_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five approximate nearest neighbors of every complete track, with high recall."""
    catalogue = inputs.catalogue(spark, data_dir)
    return neighbors.all_neighbors(
        catalogue, SIMILAR_COUNT, neighbors.APPROXIMATE_EFFORT
    )
