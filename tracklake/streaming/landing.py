"""Streaming ingestion of CSV files from the landing folder into bronze."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tracklake.concurrency import run_concurrently
from tracklake.operators.deliveries import parse_lines, rejected_lines, valid_rows
from tracklake.sources.lake import Lake
from tracklake.sources.landing import (
    number_lines,
    check_no_hidden_files,
    read_landing_stream,
)
from tracklake.streaming.feeds import MAX_BYTES_PER_BATCH, start_stream


def start_landing_stream(
    lake: Lake,
    landing_path: str,
    interval: str | None = None,
    max_bytes_per_batch: int = MAX_BYTES_PER_BATCH,
) -> StreamingQuery:
    """Upsert tracks from new CSV files into bronze, and quarantine invalid lines.

    Versions of a track are ordered by source file name and line number, so a late-arriving file
    never overrides one whose name sorts later. A file whose name starts with `_` or `.` fails the
    stream, because Spark treats it as hidden and cannot read it.
    """

    def process_batch(batch_df: DataFrame) -> None:
        check_no_hidden_files(lake.spark, landing_path)
        parsed_df = number_lines(parse_lines(batch_df))
        run_concurrently(
            lake.spark,
            lambda: lake.bronze.upsert(valid_rows(parsed_df)),
            lambda: lake.quarantine("landing_lines").upsert(rejected_lines(parsed_df)),
        )

    stream_df = read_landing_stream(lake.spark, landing_path, max_bytes_per_batch)
    return start_stream(lake, "landing", stream_df, process_batch, interval)
