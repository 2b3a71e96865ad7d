"""Incremental and streaming queries. Each replays a stored feed and returns the final table.

The feed is replayed out of order in several batches, and the job restarts between them.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tracklake.operators.scaling import Scaler
from tracklake.plans.incremental import (
    LIVE_ARTISTS,
    LIVE_SEGMENTS,
    LiveTable,
    apply_updates,
    refresh_live_table,
)
from tracklake.queries import inputs
from tracklake.sources.lake import Lake
from tracklake.sources.landing import restore_landing
from tracklake.sources.scratch import create_scratch_folder
from tracklake.streaming import updates
from tracklake.streaming.feeds import deliveries_of, replay, watch_parquet
from tracklake.streaming.landing import start_landing_stream
from tracklake.streaming.requests import REQUEST_ANSWERS, RequestService


def _replay_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    start_query: Callable[[DataFrame], StreamingQuery],
) -> None:
    """Replay an input table through a streaming query, batched by its first column."""
    source_df = inputs.table(spark, data_dir, table_name)
    folder = create_scratch_folder(spark)
    replay(
        source_df,
        col(source_df.columns[0]),
        lambda batch: batch.write.parquet(folder, mode="append"),
        lambda: start_query(watch_parquet(spark, folder, source_df.schema)),
    )


def _create_seeded_lake(
    spark: SparkSession, data_dir: str, live_table: LiveTable
) -> Lake:
    """Create a scratch lake, seed silver from the track export and build the live table."""
    lake = inputs.create_scratch_lake(spark)
    lake.silver.replace(inputs.silver(spark, data_dir))
    refresh_live_table(lake, live_table)
    return lake


def artist_popularity_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply track updates batch by batch and return the resulting artist table."""
    lake = _create_seeded_lake(spark, data_dir, LIVE_ARTISTS)
    for batch in deliveries_of(
        inputs.table(spark, data_dir, "track_updates"), col("update_id")
    ):
        apply_updates(lake, batch, [LIVE_ARTISTS])
    return (
        lake.gold(LIVE_ARTISTS.name).read().drop("earliest_release", "latest_release")
    )


def stream_landing_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landing files into bronze and return it, with each track's source file and line."""
    lake = inputs.create_scratch_lake(spark)
    folder = create_scratch_folder(spark)
    replay(
        inputs.table(spark, data_dir, "landing_lines"),
        col("file_name"),
        lambda lines: restore_landing(lines, folder),
        lambda: start_landing_stream(lake, folder),
    )
    return lake.bronze.read()


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the update stream into an empty silver table and return each track's latest version."""
    lake = inputs.create_scratch_lake(spark)
    _replay_table(
        spark,
        data_dir,
        "track_updates",
        lambda stream: updates.start_update_stream(lake, stream),
    )
    return lake.silver.read(with_order=True)


def stream_popularity_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the update stream and return the resulting popularity segment table."""
    lake = _create_seeded_lake(spark, data_dir, LIVE_SEGMENTS)
    _replay_table(
        spark,
        data_dir,
        "track_updates",
        lambda stream: updates.start_update_stream(lake, stream, [LIVE_SEGMENTS]),
    )
    return lake.gold(LIVE_SEGMENTS.name).read()


def stream_ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count updates, tracks and invalid rows per hour as a health check of the feed."""
    lake = inputs.create_scratch_lake(spark)
    _replay_table(
        spark,
        data_dir,
        "track_updates",
        lambda stream: updates.start_hourly_count_stream(lake, stream),
    )
    return lake.gold(updates.HOURLY_COUNTS).read()


def stream_cluster_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each complete update to the nearest initial center, using the export's scaling."""
    lake = inputs.create_scratch_lake(spark)
    scaler = Scaler.fit(inputs.silver(spark, data_dir))
    centers = inputs.load_initial_centers(spark, data_dir)
    _replay_table(
        spark,
        data_dir,
        "track_updates",
        lambda stream: updates.start_cluster_assignment_stream(
            lake, stream, scaler, centers
        ),
    )
    return lake.gold(updates.UPDATE_CLUSTERS).read()


def stream_request_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the request stream and return the list of similar tracks for each request."""
    lake = inputs.create_scratch_lake(spark)
    service = RequestService(lake, inputs.catalogue(spark, data_dir))
    _replay_table(spark, data_dir, "similar_requests", service.follow)
    return lake.gold(REQUEST_ANSWERS).read()
