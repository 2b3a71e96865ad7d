from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from tests.builders import NAN, make_raw_df, make_silver_df, track
from tests.compare import assert_same_rows, run_sql
from tracklake import InsufficientData
from tracklake.functions.columns import percentage
from tracklake.operators import aggregates, audit, ranking
from tracklake.queries import ingest


@pytest.fixture(scope="module")
def tracks(spark):
    return make_silver_df(
        spark,
        track("t1", artists="Ann", popularity=40, tempo=100.0),
        track(
            "t2", artists="Ann, Bo", popularity=20, duration_ms=120000, explicit=True
        ),
        track("t3", artists="Ann;Cy", popularity=21, tempo=NAN, track_genre=""),
        track("t4", artists=None, popularity=0, track_genre=None),
        track("t5", artists="Bo, Bo", popularity=100, duration_ms=90000, explicit=None),
        track("t6", artists="Cy, ", popularity=None, track_genre="Folk"),
    )


def test_artist_popularity_explodes_artists_and_sorts_by_track_count(tracks):
    result = aggregates.artist_popularity(tracks).select(
        "artists",
        "track_count",
        "avg_popularity",
        "avg_duration",
        "explicit_track_ratio",
    )
    assert result.collect() == [
        ("Bo", 3, pytest.approx(220 / 3), pytest.approx(5 / 3), 1.0),
        ("Ann", 2, 30.0, 1.5, 0.5),
        ("Ann;Cy", 1, 21.0, 1.0, 0.0),
        ("Cy", 1, None, 1.0, 0.0),
    ]


def test_frequent_artists_splits_collaborations(tracks):
    assert ranking.frequent_artists(tracks, 2).collect() == [
        (1, "Ann", 3),
        (2, "Bo", 3),
    ]


def test_genre_analysis_is_case_sensitive_and_drops_blank_genres(tracks):
    counts = aggregates.genre_analysis(tracks).select("genres", "track_count")
    assert counts.collect() == [("folk", 3), ("Folk", 1)]


def test_all_five_segments_are_listed_in_order(tracks):
    result = aggregates.popularity_segments(tracks)
    assert result.select(
        "popularity_segment", "track_count", "avg_tempo"
    ).collect() == [
        ("Very Low", 1, 0.5),
        ("Low", 2, 100.0),
        ("Medium", 0, None),
        ("High", 0, None),
        ("Very High", 1, 0.5),
    ]


def test_include_lowest_puts_zero_popularity_in_lowest_segment(tracks):
    assert (
        aggregates.popularity_segments(tracks, include_lowest=True).first().track_count
        == 2
    )


def test_segment_share_is_null_when_total_is_zero(tracks):
    shares = ranking.segment_share(
        aggregates.popularity_segments(tracks.where("popularity = 0"))
    )
    assert [row.share_pct for row in shares.collect()] == [None] * 5


def test_percentage_rounds_half_to_even(spark):
    shares = spark.range(2001).select("id", percentage(col("id"), lit(2000)))
    assert all(
        share == round(Fraction(count, 2)) / 10 for count, share in shares.collect()
    )


def test_aggregate_error_names_missing_column(tracks):
    with pytest.raises(InsufficientData, match="track_genre"):
        aggregates.genre_analysis(tracks.drop("track_genre"))


def test_all_listings_counts_track_once_per_genre_with_latest_values(spark):
    raw = make_raw_df(
        spark,
        track("a", track_genre="rock", popularity=1),
        track("a", track_genre="rock", popularity=2),
        track("a", track_genre="jazz", popularity=30),
    )
    result = aggregates.genre_analysis_all_listings(raw)
    assert_same_rows(
        result.select(
            "genres", "track_count", "kept_count", "avg_popularity"
        ).collect(),
        [("rock", 1, 0, 30.0), ("jazz", 1, 1, 30.0)],
    )


def test_duplicate_audit_distinguishes_null_from_values_but_not_nan(spark):
    raw = make_raw_df(
        spark,
        track("same", tempo=None, energy=0.0),
        track("same", tempo=NAN, energy=-0.0),
        track("differs", popularity=None, artists="", track_genre=""),
        track("differs", artists=None),
        track("single"),
    )
    assert sorted(audit.duplicate_audit(raw).collect()) == [
        ("differs", 2, 2, 3, None, 50, 1, ["artists", "popularity", "track_genre"]),
        ("same", 2, 0, 1, 50, 50, 1, []),
    ]


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    _, exact = run_sql(
        data_dir,
        """
        SELECT if(grouping(track_genre), '', track_genre), count(*), count(DISTINCT track_id),
            len(list_distinct([a FOR a IN flatten(list(string_split(artists, ', '))) IF a <> '']))
        FROM raw_tracks GROUP BY ROLLUP (track_genre)
        HAVING grouping(track_genre) OR track_genre <> ''
        """,
    )
    estimates = {
        row[1]: row for row in ingest.approx_distinct_counts(spark, data_dir).collect()
    }
    assert len(estimates) == len(exact)
    for genre, row_count, *distinct_counts in exact:
        assert estimates[genre][:3] == ("genre" if genre else "all", genre, row_count)
        assert list(estimates[genre][3:]) == pytest.approx(
            distinct_counts, rel=0.05, abs=2
        )


def test_approx_distinct_counts_returns_total_row_for_empty_input(spark):
    assert audit.approx_distinct_counts(make_raw_df(spark)).collect() == [
        ("all", "", 0, 0, 0)
    ]
