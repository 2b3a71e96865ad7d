"""Streaming jobs for track updates, which may be late, out of order or duplicated."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr, hour, make_dt_interval
from pyspark.sql.streaming import StreamingQuery

from tracklake.functions.geometry import Point
from tracklake.operators.clusters import assign_clusters
from tracklake.operators.scaling import Scaler, is_complete
from tracklake.plans.incremental import LiveTable, apply_updates
from tracklake.schemas import AUDIO_FEATURES
from tracklake.sources.lake import Lake
from tracklake.sources.scratch import materialize
from tracklake.streaming.feeds import start_stream

HOURLY_COUNTS = "hourly_ingest_counts"
UPDATE_CLUSTERS = "update_clusters"


def start_update_stream(
    lake: Lake,
    updates_df: DataFrame,
    live_tables: Sequence[LiveTable] = (),
    interval: str | None = None,
) -> StreamingQuery:
    """Apply each micro-batch to bronze and silver, then refresh the live gold tables."""
    return start_stream(
        lake,
        "updates",
        updates_df,
        lambda df: apply_updates(lake, df, live_tables),
        interval,
    )


def start_cluster_assignment_stream(
    lake: Lake,
    updates_df: DataFrame,
    scaler: Scaler,
    centers: Mapping[int, Point],
    interval: str | None = None,
) -> StreamingQuery:
    """Append each complete update's nearest cluster to `gold/update_clusters` exactly once."""
    table = lake.gold(UPDATE_CLUSTERS)
    clustered_df = assign_clusters(
        scaler.vectorize(updates_df.dropna(subset="track_id")), centers
    )
    assignments_df = clustered_df.select("update_id", "track_id", "cluster", "distance")

    def process_batch(batch_df: DataFrame) -> None:
        table.append(table.unseen(batch_df.distinct(), "update_id"))

    return start_stream(lake, UPDATE_CLUSTERS, assignments_df, process_batch, interval)


def build_hourly_facts(updates_df: DataFrame) -> DataFrame:
    """Unpivot each update into hourly fact rows for its update id and track id, dropping nulls."""
    fetched_at = col("fetched_at")
    day = col("fetched_at").cast("date")
    hour_start = day.cast("timestamp_ntz") + make_dt_interval(hours=hour(fetched_at))
    facts_df = updates_df.select(
        day.alias("day"),
        hour_start.alias("hour_start"),
        expr(
            "stack(2, true, string(update_id), false, track_id) AS (is_update, subject)"
        ),
        col("track_id").isNull().alias("lacks_id"),
        (~is_complete(AUDIO_FEATURES)).alias("incomplete"),
    )
    is_incomplete_update = col("incomplete") & col("is_update")
    return facts_df.dropna(subset="subject").withColumn(
        "incomplete", is_incomplete_update
    )


def aggregate_hourly_counts(facts_df: DataFrame) -> DataFrame:
    """Count distinct updates, distinct tracks and invalid updates per hour of `fetched_at`."""
    agg_exprs = (
        count_if("is_update").alias("record_count"),
        count_if(~col("is_update")).alias("track_count"),
        count_if("lacks_id").alias("missing_id_count"),
        count_if("incomplete").alias("incomplete_count"),
    )
    return facts_df.distinct().groupBy("hour_start").agg(*agg_exprs)


def start_hourly_count_stream(
    lake: Lake, updates_df: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Keep `gold/hourly_ingest_counts` up to date, no matter how late updates arrive.

    The query is stateless. Facts are appended to a folder partitioned by day, and each micro-batch
    recomputes only the hours it affects. Facts are deduplicated before aggregation, so a partially
    written batch is safe to retry.
    """
    table = lake.gold(HOURLY_COUNTS)
    facts_path = lake.table("state", "hourly_facts").path

    def process_batch(batch_df: DataFrame) -> None:
        facts_df = materialize(build_hourly_facts(batch_df).distinct())
        facts_df.hint("rebalance", "day").write.partitionBy("day").parquet(
            facts_path, mode="append"
        )
        hours_df = materialize(
            facts_df.selectExpr("string(day) AS day", "hour_start").distinct()
        )
        paths = [
            f"{facts_path}/day={day}"
            for (day,) in hours_df.select("day").distinct().collect()
        ]
        stored_df = lake.spark.read.schema(facts_df.drop("day").schema).parquet(*paths)
        table.append(
            aggregate_hourly_counts(stored_df.join(hours_df, "hour_start", "left_semi"))
        )

    return start_stream(lake, HOURLY_COUNTS, updates_df, process_batch, interval)
