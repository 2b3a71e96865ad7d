"""Job that builds the gold layer from silver: aggregates, clusters and recommendations."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from tracklake.concurrency import memoize, run_concurrently
from tracklake.errors import InsufficientData
from tracklake.frames import get_existing_columns
from tracklake.models.clustering import ClusterModel
from tracklake.operators import aggregates
from tracklake.operators.clusters import centers_table, observe_profile
from tracklake.operators.recommend import track_recommendations
from tracklake.operators.scaling import Catalogue
from tracklake.plans.bundles import Bundle, export_table
from tracklake.plans.outcomes import Outcome, publish, withdraw
from tracklake.plans.silver import ensure_silver
from tracklake.sources.lake import Lake
from tracklake.sources.scratch import scratch_scope

MIN_TRACKS_FOR_GOLD_CLUSTERS = 1000

AGGREGATES = {
    "artist_popularity": aggregates.artist_popularity,
    "genre_analysis": aggregates.genre_analysis,
    "year_trends": aggregates.year_trends,
    "popularity_segments": aggregates.popularity_segments,
}
AUDIO_CLUSTERS = "audio_clusters"
RECOMMENDATIONS = "track_recommendations"
PRODUCTS = (*AGGREGATES, AUDIO_CLUSTERS, RECOMMENDATIONS)

# The clustering product has three tables. Every other product has one table with the same name.
TRACK_CLUSTERS = "audio_clusters_track_clusters"
CLUSTER_PROFILE = "audio_clusters_cluster_profile"
CLUSTER_CENTERS = "audio_clusters_cluster_centers"
CLUSTER_TABLES = (TRACK_CLUSTERS, CLUSTER_PROFILE, CLUSTER_CENTERS)

# Maps each table to its track count column, if it has one.
_TRACK_COUNTS = {
    **dict.fromkeys(AGGREGATES, "track_count"),
    CLUSTER_PROFILE: "cluster_size",
}


class GoldInputs:
    """Materialized tracks, with a lazily fitted and cached `catalogue()` and `cluster_model()`."""

    def __init__(self, tracks: DataFrame):
        self.tracks = tracks
        self.catalogue = memoize(lambda: Catalogue.of(tracks))
        self.cluster_model = memoize(lambda: ClusterModel.fit(self.catalogue()))


def refresh_gold(
    lake: Lake,
    products: Sequence[str] = PRODUCTS,
    export: bool = True,
    allow_empty: bool = False,
) -> list[Outcome]:
    """Rebuild gold from silver, first rebuilding silver if an interrupted run left it missing."""
    return publish_gold(
        lake, GoldInputs(ensure_silver(lake)), products, export, allow_empty
    )


@scratch_scope()
def publish_gold(
    lake: Lake,
    inputs: GoldInputs,
    products: Sequence[str] = PRODUCTS,
    export: bool = True,
    allow_empty: bool = False,
) -> list[Outcome]:
    """Overwrite each product's tables and, optionally, their CSV exports.

    A product with too few tracks or a missing column is skipped and its existing tables are
    unpublished. With `allow_empty`, the aggregates are written even if the input is empty.
    """
    can_build = allow_empty or not inputs.tracks.isEmpty()

    def write(name: str, df: DataFrame) -> Outcome:
        outcome = publish(lake, "gold", name, df, _TRACK_COUNTS.get(name))
        if export:
            export_table(lake, name, lake.gold(name).read())
        return outcome

    def unpublish(name: str, reason: Exception) -> Outcome:
        lake.export(name).withdraw()
        return withdraw(lake, "gold", name, reason)

    def refresh(product: str) -> list[Outcome]:
        try:
            if not can_build:
                raise InsufficientData("there are no tracks")
            if product == AUDIO_CLUSTERS:
                return _store_clusters(inputs, write)
            return [write(product, _build_product_table(product, inputs))]
        except InsufficientData as error:
            table_names = CLUSTER_TABLES if product == AUDIO_CLUSTERS else [product]
            return [unpublish(name, error) for name in table_names]

    results = run_concurrently(
        lake.spark, *(partial(refresh, product) for product in products)
    )
    return [outcome for outcomes in results for outcome in outcomes]


def load_gold_bundle(lake: Lake) -> Bundle:
    """Load the gold products, with None for any table that was skipped or never built."""

    def read(name: str) -> DataFrame | None:
        return lake.gold(name).read() if lake.gold(name).exists() else None

    clusters = {
        name.removeprefix(f"{AUDIO_CLUSTERS}_"): read(name) for name in CLUSTER_TABLES
    }
    return {
        name: clusters if name == AUDIO_CLUSTERS else read(name) for name in PRODUCTS
    }


def _build_product_table(product: str, inputs: GoldInputs) -> DataFrame:
    if product == RECOMMENDATIONS:
        return track_recommendations(inputs.catalogue())
    return AGGREGATES[product](inputs.tracks)


def _store_clusters(
    inputs: GoldInputs, write: Callable[[str, DataFrame], Outcome]
) -> list[Outcome]:
    """Write the three clustering tables, collecting profile metrics while writing the labels."""
    inputs.catalogue().require(MIN_TRACKS_FOR_GOLD_CLUSTERS, "the gold clustering")
    model = inputs.cluster_model()
    spark = inputs.tracks.sparkSession
    labelled, get_profile = observe_profile(
        model.transform(inputs.tracks), list(model.centers)
    )
    output_cols = get_existing_columns(
        labelled, ["id", "name", "artists", "popularity", "cluster"]
    )
    tracks_outcome, centers_outcome = run_concurrently(
        spark,
        partial(write, TRACK_CLUSTERS, labelled.select(output_cols)),
        partial(
            write,
            CLUSTER_CENTERS,
            centers_table(spark, model.centers, model.scaler.features),
        ),
    )
    return [tracks_outcome, write(CLUSTER_PROFILE, get_profile()), centers_outcome]
