import datetime
import os
import time

import pytest
from pyspark.sql.functions import expr

from tests.builders import (
    make_csv_line,
    make_silver_df,
    track,
    update,
    make_updates_df,
    write_csv,
)
from tests.compare import assert_same_rows
from tracklake.errors import HiddenInputFileError
from tracklake.plans import incremental
from tracklake.plans.bronze import load_landing
from tracklake.plans.gold import AGGREGATES
from tracklake.plans.incremental import LIVE_ARTISTS, LIVE_TABLES
from tracklake.plans.maintenance import compact_lake
from tracklake.schemas import SIMILAR_REQUESTS, TRACK_UPDATES
from tracklake.sources.tables import Table
from tracklake.streaming import updates
from tracklake.streaming.landing import start_landing_stream


def backdate(path, days):
    os.utime(path, (time.time() - days * 86400,) * 2)


def assert_incremental_matches_rebuild(lake):
    for name, rebuild in AGGREGATES.items():
        stored_df = lake.gold(name).read()
        rebuilt_df = rebuild(lake.silver.read())
        assert stored_df.dtypes == rebuilt_df.dtypes
        assert_same_rows(stored_df.collect(), rebuilt_df.collect())


def test_late_file_does_not_override_file_whose_name_sorts_later(lake, tmp_path):
    landing_dir = tmp_path / "landing"
    write_csv(landing_dir / "b.csv", make_csv_line("x", popularity=2), "cut")
    write_csv(
        landing_dir / "c.csv",
        make_csv_line("y", popularity=3),
        make_csv_line("y", popularity=4),
    )
    write_csv(landing_dir / "z.csv.tmp", make_csv_line("x", popularity=9))
    start_landing_stream(
        lake, str(landing_dir), max_bytes_per_batch=1
    ).awaitTermination()
    write_csv(
        landing_dir / "a.csv",
        make_csv_line("x", popularity=1),
        make_csv_line(""),
        make_csv_line("z"),
    )
    backdate(landing_dir / "a.csv", 30)
    start_landing_stream(lake, str(landing_dir)).awaitTermination()

    assert len(lake.bronze.current()) == 3
    bronze_df = lake.bronze.read().select(
        "track_id", "file_name", "line_no", "popularity"
    )
    assert sorted(bronze_df.collect()) == [
        ("x", "b.csv", 2, 2),
        ("y", "c.csv", 3, 4),
        ("z", "a.csv", 4, 50),
    ]
    rejected_df = lake.quarantine("landing_lines").read().select("file_name", "reason")
    assert sorted(rejected_df.collect()) == [
        ("a.csv", "missing_id"),
        ("b.csv", "bad_shape"),
    ]


def test_hidden_files_load_in_batch_but_raise_in_streaming(lake, tmp_path):
    landing_dir = tmp_path / "landing"
    for name in ("_b", ".c"):
        write_csv(landing_dir / f"{name}.csv", make_csv_line(name))
    load_landing(lake, str(landing_dir))
    lineage_df = lake.bronze.read().select("track_id", "file_name", "line_no")
    assert sorted(lineage_df.collect()) == [(".c", ".c.csv", 2), ("_b", "_b.csv", 2)]
    with pytest.raises(HiddenInputFileError, match=r"\.c\.csv, _b\.csv"):
        start_landing_stream(lake, str(landing_dir))


def test_update_writes_only_affected_artists_after_compaction(spark, lake):
    tracks_df = make_silver_df(
        spark, *(track(f"t{n}", artists=f"Artist {n // 2}") for n in range(40))
    )
    lake.silver.replace(
        tracks_df.withColumn("release_date", expr("TIMESTAMP_NTZ '1999-01-01'"))
    )
    incremental.apply_updates(
        lake, make_updates_df(spark, update(5, 5, "t0")), [LIVE_ARTISTS]
    )
    assert [outcome.layer for outcome in compact_lake(lake, min_increments=1)] == [
        "silver"
    ]

    artist_update = update(6, 1, "t2", artists="Artist 0")
    stale_update = update(4, 1, "t0", artists="Old")
    incremental.apply_updates(
        lake, make_updates_df(spark, artist_update, stale_update), [LIVE_ARTISTS]
    )
    for layer in ("state", "gold"):
        written_df = spark.read.parquet(lake.table(layer, LIVE_ARTISTS.name).location())
        assert {row.artists for row in written_df.collect()} == {"Artist 0", "Artist 1"}
    rebuilt_df = AGGREGATES[LIVE_ARTISTS.name](lake.silver.read())
    assert_same_rows(
        lake.gold(LIVE_ARTISTS.name).read().collect(), rebuilt_df.collect()
    )


def test_updates_retract_old_artist_credits_exactly_and_are_idempotent(spark, lake):
    def read_artist_stats():
        columns = ["artists", "track_count", "avg_energy", "avg_popularity"]
        return sorted(lake.gold(LIVE_ARTISTS.name).read().select(columns).collect())

    lake.silver.replace(
        make_silver_df(
            spark,
            track("a", artists="Ann, Gone", energy=0.1),
            track("b", energy=0.2),
            track("c", energy=0.0, popularity=None),
        )
    )
    incremental.refresh_live_table(lake, LIVE_ARTISTS)
    batch_df = make_updates_df(
        spark, update(1, 1, "a", artists="Bo, Bo"), update(2, 1, "b", artists=None)
    )
    for _ in range(2):
        incremental.apply_updates(lake, batch_df, [LIVE_ARTISTS])
        assert read_artist_stats() == [("Ann", 1, 0.0, None), ("Bo", 2, 0.5, 50.0)]

    lake.silver.replace(make_silver_df(spark, track("z", artists="Zed")))
    incremental.refresh_live_table(lake, LIVE_ARTISTS)
    assert read_artist_stats() == [("Zed", 1, 0.5, 50.0)]
