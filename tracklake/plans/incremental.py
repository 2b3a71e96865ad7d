"""Incremental updates of bronze, silver and the gold aggregates, without a full rebuild.

Each live gold table has a ledger in the state layer, which records every batch's deltas to the
totals of each group. The ledger is stamped with the silver version it reflects, and the gold table
with the ledger version. Each step is a single atomic, idempotent write, so after a failure at any
point, retrying the batch or applying the next one restores consistency.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tracklake.concurrency import run_concurrently
from tracklake.operators import aggregates
from tracklake.operators.clean import clean_columns, nan_to_null
from tracklake.operators.totals import sum_totals, aggregate_deltas, to_means
from tracklake.plans.bronze import quarantine_updates
from tracklake.plans.silver import ensure_silver
from tracklake.sources.lake import Lake
from tracklake.sources.tables import DELETED, KeyedTable, filter_by_keys


@dataclass(frozen=True)
class LiveTable:
    """An incremental gold table of track counts, means and an optional release range per `key`.

    `members` returns one row per track and group; `present` formats the complete output table.
    """

    name: str
    key: str
    means: Mapping[str, str]
    members: Callable[[DataFrame], DataFrame]
    present: Callable[[DataFrame], DataFrame] = lambda df: df
    has_releases: bool = False

    def entries(self, tracks: DataFrame) -> DataFrame:
        """Aggregate tracks into ledger deltas, retracting rows where `is_current` is false.

        Unlike a sum, a min or max cannot be retracted, so tables with a release range also group
        their totals by release.
        """
        members = self.members(tracks)
        if self.has_releases:
            members = members.withColumn(
                "release", col(aggregates.release_column(tracks))
            )
        return sum_totals(
            aggregate_deltas(members, self._groups, self.means), self._groups
        )

    def figures(self, ledger: DataFrame) -> DataFrame:
        """Aggregate a ledger into one row per key, with a count of 0 if no tracks remain."""
        totals = sum_totals(ledger, self._groups)
        if self.has_releases:
            release = when(col("track_count") > 0, col("release"))
            bounds = F.min(release).alias("earliest_release"), F.max(release).alias(
                "latest_release"
            )
            totals = sum_totals(totals, [self.key], *bounds)
        return to_means(totals, self.key, self.means)

    @property
    def _groups(self) -> list[str]:
        return [self.key, "release"] if self.has_releases else [self.key]


LIVE_ARTISTS = LiveTable(
    "artist_popularity",
    "artists",
    aggregates.ARTIST_MEANS,
    aggregates.artist_credits,
    has_releases=True,
)
LIVE_SEGMENTS = LiveTable(
    "popularity_segments",
    "popularity_segment",
    aggregates.SEGMENT_MEANS,
    aggregates.segment_memberships,
    lambda df: aggregates.with_all_segments(df, ["track_count"]).drop("segment_no"),
)
LIVE_TABLES = (
    LIVE_ARTISTS,
    LIVE_SEGMENTS,
    LiveTable(
        "genre_analysis", "genres", aggregates.GENRE_MEANS, aggregates.genre_memberships
    ),
    LiveTable(
        "year_trends",
        "release_year",
        aggregates.YEAR_MEANS,
        aggregates.year_memberships,
    ),
)


def apply_updates(
    lake: Lake, updates: DataFrame, live_tables: Sequence[LiveTable] = ()
) -> None:
    """Upsert a batch of track updates into silver, and refresh the live tables.

    If bronze exists, the updates are also upserted there so that they survive a silver rebuild.
    Late-arriving updates never overwrite newer ones, and replaying an update is a no-op.
    """
    tracks = nan_to_null(updates.dropna(subset="track_id"))
    writes = [
        partial(lake.silver.upsert, clean_columns(tracks)),
        partial(quarantine_updates, lake, updates),
    ]
    if lake.bronze.exists():
        ensure_silver(lake)
        writes.append(partial(lake.bronze.upsert, tracks))
    run_concurrently(lake.spark, *writes)
    run_concurrently(
        lake.spark, *(partial(refresh_live_table, lake, spec) for spec in live_tables)
    )


def refresh_live_table(lake: Lake, spec: LiveTable) -> None:
    """Refresh a gold table from silver. For keyed tables, only changed rows are written."""
    ledger = lake.table("state", spec.name)
    table = lake.gold(spec.name)
    silver_version = lake.silver.latest().number
    if (changes := lake.silver.changes_since(ledger.stamp())) is None:
        all_tracks = lake.silver.read().withColumn("is_current", lit(True))
        ledger.replace(spec.entries(all_tracks), silver_version)
    else:
        ledger.append(spec.entries(changes), silver_version)

    version = ledger.latest().number
    new_entries = (
        ledger.added_since(table.stamp()) if isinstance(table, KeyedTable) else None
    )
    if new_entries is None:
        table.replace(
            spec.present(spec.figures(ledger.read()).where("track_count > 0")), version
        )
    else:
        changed_rows = spec.figures(
            filter_by_keys(ledger.read(), new_entries.select(spec.key))
        )
        metadata_columns = {
            "ledger_version": lit(version),
            DELETED: col("track_count") == 0,
        }
        table.append(changed_rows.withColumns(metadata_columns), version)
