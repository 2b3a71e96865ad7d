import threading

import pytest

from tests.builders import make_raw_df, make_silver_df, track, update, make_updates_df
from tests.compare import assert_same_rows
from tracklake import NotStored
from tracklake.concurrency import run_concurrently
from tracklake.operators.clusters import cluster_profile, observe_profile
from tracklake.plans import gold
from tracklake.plans.bronze import ingest_export, merge_updates
from tracklake.plans.exploration import explore
from tracklake.plans.outcomes import publish
from tracklake.plans.silver import ensure_silver


def skipped_names(outcomes):
    return {outcome.name for outcome in outcomes if outcome.status == "skipped"}


def test_ingest_replaces_bronze_only_and_quarantines_rows_without_id(spark, lake):
    lake.silver.replace(make_silver_df(spark, track("kept")))
    ingest_export(lake, make_raw_df(spark, track("old")))
    assert (
        ingest_export(
            lake, make_raw_df(spark, track("a"), track(None), track("a"))
        ).row_count
        == 1
    )
    assert lake.bronze.read().select("track_id", "row_no").collect() == [("a", 2)]
    assert lake.quarantine("raw_tracks").read().select("row_no").collect() == [(1,)]
    assert lake.silver.read().first().id == "kept"


def test_merge_classifies_changes_and_ignores_duplicate_or_stale_updates(spark, lake):
    def merge(*updates):
        merge_updates(lake, make_updates_df(spark, *updates))
        changes = dict(lake.table("audit", "bronze_changes").read().collect())
        return changes, dict(
            lake.bronze.read().select("track_id", "popularity").collect()
        )

    ingest_export(
        lake, make_raw_df(spark, track("a"), track("b", tempo=None), track("c"))
    )
    updates = [
        update(2, 5, "a", popularity=None),
        update(1, 5, "a", popularity=1),
        update(3, 4, "a", popularity=2),
        update(4, 1, "b", tempo=float("nan")),
        update(5, 1, "d"),
        update(6, 1, None),
    ]
    expected_popularity = {"a": None, "b": 50, "c": 50, "d": 50}
    assert merge(*updates) == (
        {"a": "updated", "b": "unchanged", "d": "inserted"},
        expected_popularity,
    )
    assert merge(*updates[1:]) == (
        dict.fromkeys("abd", "unchanged"),
        expected_popularity,
    )
    assert lake.quarantine("track_updates").read().select("update_id").collect() == [
        (6,)
    ]


def test_silver_is_rebuilt_if_uncommitted_or_empty_and_otherwise_reused(spark, lake):
    with pytest.raises(NotStored):
        ensure_silver(lake)
    ingest_export(lake, make_raw_df(spark, track("a"), track("b")))
    with pytest.raises(KeyboardInterrupt), lake.silver.new_version() as path:
        make_silver_df(spark, track("a")).write.parquet(path)
        raise KeyboardInterrupt
    assert ensure_silver(lake).count() == 2

    lake.silver.replace(make_silver_df(spark))
    assert ensure_silver(lake).count() == 2
    committed_version = lake.silver.latest()
    ensure_silver(lake)
    assert lake.silver.latest() == committed_version


@pytest.mark.parametrize("count", [0, 100])
def test_counts_and_profile_observed_on_write_match_stored_rows(spark, lake, count):
    labelled_df = spark.range(0, count, 1, 4).selectExpr(
        "int(id % 3) AS cluster",
        "if(id % 3 > 0, id, NULL) AS popularity",
        "id / 7 AS energy",
    )
    observed_df, get_profile = observe_profile(labelled_df, [0, 1, 2, 3])
    outcome = publish(lake, "gold", "labelled", observed_df, "cluster")
    stored_df = lake.gold("labelled").read()
    assert outcome.row_count == stored_df.count() == count
    assert outcome.track_total == sum(row_id % 3 for row_id in range(count))
    assert get_profile().dtypes == cluster_profile(stored_df).dtypes
    assert_same_rows(get_profile().collect(), cluster_profile(stored_df).collect())


def test_exploration_skips_sections_with_missing_columns(spark, lake):
    tracks = make_silver_df(spark, track("a"), track("b", popularity=None))
    lake.silver.replace(tracks.drop("duration_ms", "explicit", "artists"))
    outcomes = {outcome.name: outcome for outcome in explore(lake)}
    assert skipped_names(outcomes.values()) == {
        "duration_histogram",
        "explicit_box_stats",
        "explicit_share",
        "frequent_artists",
    }
    density = outcomes["popularity_density"]
    assert (density.status, density.row_count, density.track_total) == ("written", 0, 1)


def test_actions_run_concurrently_and_propagate_errors(spark):
    barrier = threading.Barrier(2, timeout=30)
    assert sorted(run_concurrently(spark, barrier.wait, barrier.wait)) == [0, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
