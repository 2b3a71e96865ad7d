"""Status and row count reporting for job outputs."""

import logging
from collections.abc import Iterable
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, expr

from tracklake.frames import create_small_df
from tracklake.sources.lake import Lake

log = logging.getLogger(__name__)

WRITTEN = "written"
SKIPPED = "skipped"


@dataclass(frozen=True)
class Outcome:
    """The result of one job output. `track_total`, if set, counts the tracks its rows represent."""

    layer: str
    name: str
    status: str
    row_count: int = 0
    track_total: int | None = None


def written_outcome(
    layer: str, name: str, df: DataFrame, track_count_expr: str | None = None
) -> Outcome:
    """Report a stored table's counts. `track_count_expr` is SQL for each row's track count."""
    return _outcome_from_counts(
        layer, name, *df.select(_count_expressions(track_count_expr)).first()
    )


def skipped_outcome(layer: str, name: str, reason: Exception) -> Outcome:
    """Log why an output could not be built and return a skipped outcome."""
    log.warning("%s/%s: skipped, because %s", layer, name, reason)
    return Outcome(layer, name, SKIPPED)


def publish(
    lake: Lake,
    layer: str,
    name: str,
    df: DataFrame,
    track_count_expr: str | None = None,
) -> Outcome:
    """Overwrite a table, counting its rows during the write to avoid a second scan."""
    observation = Observation()
    lake.table(layer, name).replace(
        df.observe(observation, *_count_expressions(track_count_expr))
    )
    return _outcome_from_counts(layer, name, **observation.get)


def withdraw(lake: Lake, layer: str, name: str, reason: Exception) -> Outcome:
    """Skip a table and invalidate any previous version to prevent stale reads."""
    lake.table(layer, name).withdraw()
    return skipped_outcome(layer, name, reason)


def outcome_table(spark: SparkSession, outcomes: Iterable[Outcome]) -> DataFrame:
    """Convert outcomes to a DataFrame."""
    return create_small_df(
        spark,
        map(astuple, outcomes),
        "layer string, name string, status string, row_count long, track_total long",
    )


def _count_expressions(track_count_expr: str | None) -> list[Column]:
    counts = [count("*").alias("row_count")]
    if track_count_expr:
        counts.append(expr(f"coalesce(sum({track_count_expr}), 0) AS track_total"))
    return counts


def _outcome_from_counts(
    layer: str, name: str, row_count: int, track_total: int | None = None
) -> Outcome:
    log.info("%s/%s: stored %d rows", layer, name, row_count)
    return Outcome(layer, name, WRITTEN, row_count, track_total)
