"""Compaction job that keeps reads fast by merging the increments from upserts and streams."""

from tracklake.plans.incremental import LIVE_TABLES, refresh_live_table
from tracklake.plans.outcomes import Outcome, written_outcome
from tracklake.sources.lake import Lake

INCREMENTED_LAYERS = ("bronze", "silver", "gold", "quarantine")

# Below this many increments, compaction is not worth the cost of rewriting the table.
MIN_INCREMENTS = 32


def compact_lake(lake: Lake, min_increments: int = MIN_INCREMENTS) -> list[Outcome]:
    """Compact each table with at least `min_increments` increments into one equivalent snapshot.

    A new silver snapshot invalidates the ledgers. They are rebuilt here so that a later batch does
    not pay that cost. Run this only while no other job is writing to the lake.
    """
    outcomes = []
    for layer in INCREMENTED_LAYERS:
        for name in lake.stored_names(layer):
            table = lake.table(layer, name)
            if len(table.current()) > min_increments:
                outcomes.append(written_outcome(layer, name, table.compact()))
    for spec in LIVE_TABLES:
        ledger = lake.table("state", spec.name)
        if ledger.exists() and ledger.stamp() != lake.silver.latest().number:
            refresh_live_table(lake, spec)
    return outcomes
