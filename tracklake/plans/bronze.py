"""Bronze ingestion jobs that load raw tracks, one row per `track_id`."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from tracklake.concurrency import run_concurrently
from tracklake.operators.clean import latest_listings, nan_to_null
from tracklake.operators.dedupe import keep_last
from tracklake.operators.deliveries import (
    parse_lines,
    delivery_summary,
    rejected_lines,
    typed_rows,
    valid_rows,
)
from tracklake.operators.headers import layout_report, match_by_header
from tracklake.plans.outcomes import Outcome, publish, written_outcome
from tracklake.schemas import TRACK_COLUMNS
from tracklake.sources.csv_records import scan_csv
from tracklake.sources.lake import LANDING_ORDER, Lake
from tracklake.sources.landing import number_lines, read_landing
from tracklake.sources.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)

PREVIEW_SIZE = 5
DELIVERY_LAYOUTS = "delivery_layouts"


def quarantine_lines(lake: Lake, parsed: DataFrame) -> Outcome:
    """Overwrite `quarantine/landing_lines` with the parsed lines that failed validation."""
    return publish(lake, "quarantine", "landing_lines", rejected_lines(parsed))


def parse_landing(lake: Lake, folder: str) -> DataFrame:
    """Parse, validate and number every line of the CSV files in a landing folder."""
    return number_lines(parse_lines(read_landing(lake.spark, folder)))


def validate_lines(lake: Lake, parsed: DataFrame) -> DataFrame:
    """Quarantine invalid lines and return line counts per file. `parsed` should be materialized."""
    quarantine_lines(lake, parsed)
    return delivery_summary(parsed)


def scan_landing(lake: Lake, folder: str) -> DataFrame:
    """Quarantine a landing folder's invalid lines and return typed rows with source metadata."""
    parsed = parse_landing(lake, folder)
    quarantine_lines(lake, parsed)
    return typed_rows(parsed)


@scratch_scope()
def load_landing(lake: Lake, folder: str) -> Outcome:
    """Overwrite bronze from a landing folder, keeping each track's last row by file and line."""
    parsed = parse_landing(lake, folder)
    bronze_df, _ = run_concurrently(
        lake.spark,
        lambda: lake.bronze.replace(
            keep_last(valid_rows(parsed), ["track_id"], LANDING_ORDER)
        ),
        lambda: quarantine_lines(lake, parsed),
    )
    return _bronze_outcome(bronze_df)


@scratch_scope()
def load_by_header(lake: Lake, folder: str) -> Outcome:
    """Overwrite bronze from CSV files, mapping each file's columns by header name.

    Keep each track's last record in file order. Report rejected files and missing or extra columns
    in `audit/delivery_layouts`, and write invalid records to `quarantine/delivery_records`.
    """
    scanned = scan_csv(lake.spark, folder)
    mapped = materialize(match_by_header(scanned.records))
    lineage_cols = ["file_name", "record_no"]
    valid_df = mapped.where("reason IS NULL").drop("reason", "fields")
    invalid_df = mapped.where("reason IS NOT NULL").select(
        *lineage_cols, "reason", "fields"
    )
    bronze_df, layouts, _ = run_concurrently(
        lake.spark,
        lambda: lake.bronze.replace(keep_last(valid_df, ["track_id"], lineage_cols)),
        lambda: lake.table("audit", DELIVERY_LAYOUTS).replace(
            layout_report(scanned.files)
        ),
        lambda: publish(lake, "quarantine", "delivery_records", invalid_df),
    )
    if rejected := layouts.where("rejection IS NOT NULL").count():
        log.warning(
            "bronze/tracks: rejected %d files; see audit/%s", rejected, DELIVERY_LAYOUTS
        )
    return _bronze_outcome(bronze_df)


def _bronze_outcome(bronze_df: DataFrame) -> Outcome:
    for record in bronze_df.take(PREVIEW_SIZE):
        log.info("bronze/tracks: sample record %s", record.asDict())
    return written_outcome("bronze", "tracks", bronze_df)


def ingest_export(lake: Lake, raw: DataFrame) -> Outcome:
    """Overwrite bronze from a typed export, keeping the row with the highest `row_no` per track."""
    outcome, _ = run_concurrently(
        lake.spark,
        lambda: publish(lake, "bronze", "tracks", latest_listings(raw)),
        lambda: publish(
            lake, "quarantine", "raw_tracks", raw.where("track_id IS NULL")
        ),
    )
    return outcome


def quarantine_updates(lake: Lake, updates: DataFrame) -> None:
    """Quarantine updates with a null `track_id`, upserting to avoid duplicates."""
    lake.quarantine("track_updates").upsert(updates.where("track_id IS NULL"))


def upsert_updates(lake: Lake, updates: DataFrame) -> DataFrame:
    """Upsert each track's latest update into bronze and return those rows. Quarantine null ids."""
    latest_updates, _ = run_concurrently(
        lake.spark,
        lambda: lake.bronze.upsert(nan_to_null(updates.dropna(subset="track_id"))),
        lambda: quarantine_updates(lake, updates),
    )
    return latest_updates


def merge_updates(lake: Lake, updates: DataFrame) -> Outcome:
    """Merge updates into bronze, keeping the latest fetch and breaking ties by highest `update_id`.

    Each track in `updates` is recorded in `audit/bronze_changes` as inserted, updated or
    unchanged.
    """
    before = lake.bronze.read()
    latest_updates = upsert_updates(lake, updates)
    after = lake.bronze.read()

    def get_affected(snapshot: DataFrame, alias: str) -> DataFrame:
        tracks = snapshot.select("track_id", struct(*TRACK_COLUMNS).alias(alias))
        return tracks.join(latest_updates.select("track_id"), "track_id", "left_semi")

    change_type = (
        when(col("old").isNull(), "inserted")
        .when(col("old") == col("new"), "unchanged")
        .otherwise("updated")
    )
    joined = get_affected(after, "new").join(
        get_affected(before, "old"), "track_id", "left"
    )
    changes = joined.select("track_id", change_type.alias("change"))
    outcome, _ = run_concurrently(
        lake.spark,
        lambda: written_outcome("bronze", "tracks", after),
        lambda: publish(lake, "audit", "bronze_changes", changes),
    )
    return outcome
