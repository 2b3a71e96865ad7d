"""Jobs that build silver: the cleaned tracks that all analysis reads, one row per `id`."""

import logging

from pyspark.sql import DataFrame

from tracklake.concurrency import run_concurrently
from tracklake.operators.clean import clean_columns, clean_tracks
from tracklake.plans.outcomes import Outcome, publish, written_outcome
from tracklake.schemas import RAW_TRACKS
from tracklake.sources.exports import export_csv
from tracklake.sources.lake import LANDING_ORDER, Lake
from tracklake.sources.records import (
    BRONZE_PREFIX,
    SILVER_PREFIX,
    RecordStore,
    decode_records,
    has_prefix,
)
from tracklake.sources.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)

SILVER_EXPORT = "silver_tracks"

# Ingestion metadata in bronze, as opposed to track attributes.
_BRONZE_ONLY_COLUMNS = (*LANDING_ORDER, "record_no", "extra_fields")


def publish_silver(lake: Lake, tracks: DataFrame, export: bool = False) -> Outcome:
    """Overwrite silver with cleaned tracks, and optionally export it to CSV."""
    lake.silver.replace(tracks)
    silver_df = lake.silver.read()
    if export:
        log.info(
            "silver/tracks: exported to %s",
            export_csv(silver_df, lake.export(SILVER_EXPORT)),
        )
    return written_outcome("silver", "tracks", silver_df)


def refresh_silver(lake: Lake, export: bool = True) -> Outcome:
    """Rebuild silver from bronze. Bronze is already unique by key, so no shuffle is needed."""
    return publish_silver(
        lake, clean_columns(lake.bronze.read().drop(*_BRONZE_ONLY_COLUMNS)), export
    )


def ensure_silver(lake: Lake) -> DataFrame:
    """Read silver, first rebuilding it from bronze if it is missing, incomplete or empty."""
    if not lake.silver.has_rows() and lake.bronze.exists():
        refresh_silver(lake, export=False)
    return lake.silver.read()


def quarantine_undecodable(lake: Lake, decoded_df: DataFrame) -> Outcome:
    """Write the keys of records that failed to decode to `quarantine/store_records`."""
    invalid_keys = decoded_df.where("NOT valid").select("record_key")
    return publish(lake, "quarantine", "store_records", invalid_keys)


@scratch_scope()
def refresh_silver_from_records(
    lake: Lake, records: DataFrame, prefix: str = BRONZE_PREFIX
) -> Outcome:
    """Rebuild and export silver from the bronze JSON records in a key-value store dump.

    Tracks are deduplicated by keeping the record with the lowest key.
    """
    decoded_df = materialize(
        decode_records(records.where(has_prefix(prefix)), RAW_TRACKS)
    )
    tracks = clean_tracks(decoded_df, order="record_key").drop("record_key", "valid")
    outcome, _ = run_concurrently(
        lake.spark,
        lambda: publish_silver(lake, tracks, export=True),
        lambda: quarantine_undecodable(lake, decoded_df),
    )
    return outcome


def publish_silver_records(lake: Lake, tracks: DataFrame) -> Outcome:
    """Overwrite the keyed JSON records under the silver prefix with the cleaned tracks."""
    return written_outcome(
        "records", SILVER_PREFIX, RecordStore(lake).replace(SILVER_PREFIX, tracks, "id")
    )
