"""Test queries on small synthetic tables against hand-computed results.

Four tracks have all audio features. Only tempo varies: a and b have z-score -1, c and d have +1.
The initial centers are at -1, at +1 twice (a tie), and far from all tracks (an empty cluster).
"""

import math

import pytest

from tests.builders import (
    NAN,
    make_blobs,
    add_row_numbers,
    track,
    make_tracks_from_points,
    write_parquet,
)
from tracklake import schemas
from tracklake.queries import (
    clusters,
    exploration,
    gold,
    ingest,
    popularity,
    records,
    similarity,
)


@pytest.fixture(scope="module")
def ask(spark, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("tables")
    tracks = [
        track("a", artists="Replaced", popularity=99),
        track("a", tempo=90.0, popularity=10, artists="Bo, Ann"),
        track("b", tempo=90.0, popularity=None, artists="Bo", track_genre=""),
        track("c", tempo=110.0, popularity=30, artists=None),
        track("d", tempo=110.0, popularity=30, artists="Cy, ", track_genre="jazz"),
        track("e", tempo=NAN, popularity=0, track_genre=None),
        track(None),
    ]
    origin = dict.fromkeys(schemas.AUDIO_FEATURES, 0.0)
    centers = [
        origin | {"cluster": n, "tempo": z} for n, z in enumerate([-1.0, 1.0, 1.0, 9.0])
    ]
    columns = ("id", "popularity", "artists", "release_date", "genres")
    dated_tracks = [
        ("p", 10, ["Ann", "Ann"], "1999-05-01", ["folk", "", None]),
        ("p", 99, ["Later"], "2005", ["pop"]),
        ("q", 40, ["Ann", ""], "2001", ["folk", "jazz"]),
        ("r", None, ["Bo"], "31-12-2001", None),
        ("s", 70, None, "0000", ["jazz"]),
    ]
    dated_tracks = add_row_numbers(dict(zip(columns, row)) for row in dated_tracks)
    keys = [
        "music:1",
        "music:2",
        "music:clean:1",
        "music:gold:x",
        "music:predictor.pkl",
        "Music:1",
    ]
    values = ["{}", None, "{}", "", "x", "x"]
    store_records = [
        {"record_key": key, "record_value": value} for key, value in zip(keys, values)
    ]
    labels = [
        {"track_genre": text}
        for text in ("Ballad", "ballads", "the blues", "bass", None)
    ]
    write_parquet(
        tables_dir / "raw_tracks.parquet", add_row_numbers(tracks), schemas.RAW_TRACKS
    )
    write_parquet(
        tables_dir / "start_centers.parquet", centers, schemas.INITIAL_CENTERS
    )
    write_parquet(
        tables_dir / "dated_tracks.parquet", dated_tracks, schemas.DATED_TRACKS
    )
    write_parquet(
        tables_dir / "store_records.parquet", store_records, schemas.STORE_RECORDS
    )
    write_parquet(tables_dir / "genre_labels.parquet", labels, schemas.GENRE_LABELS)

    def run_query(query, *output_columns):
        return sorted(
            map(
                tuple,
                query(spark, str(tables_dir)).select(*output_columns or "*").collect(),
            )
        )

    return run_query


def test_layer_reconciliation(ask):
    assert ask(ingest.layer_reconciliation) == [
        ("artist_popularity", 5, 4, 1),
        ("audio_features", 5, 4, 1),
        ("bronze", 6, 5, 1),
        ("genre_analysis", 5, 3, 2),
        ("keyed", 7, 6, 1),
        ("popularity_model", 5, 4, 1),
        ("popularity_segments", 5, 3, 2),
        ("silver", 5, 5, 0),
    ]


def test_store_layer_counts(ask):
    assert ask(records.store_layer_counts) == [
        ("bronze", 2, 1),
        ("gold", 1, 1),
        ("model", 1, 0),
        ("other", 1, 0),
        ("silver", 1, 0),
        ("total", 6, 2),
    ]


def test_popularity_density(ask):
    bandwidth = 15 * 4**-0.2
    kernel_sum_at_zero = sum(
        math.exp(-((value / bandwidth) ** 2) / 2) for value in (0, 10, 30, 30)
    )
    curve = ask(exploration.popularity_density, "x", "density")
    assert (len(curve), curve[-1][0]) == (200, 30)
    assert curve[0] == pytest.approx(
        (0, kernel_sum_at_zero / (4 * bandwidth * math.sqrt(2 * math.pi)))
    )


def test_rankings_break_ties_by_name(ask):
    assert ask(similarity.top_tracks, "rank_no", "id") == [
        (1, "c"),
        (2, "d"),
        (3, "a"),
        (4, "b"),
    ]
    assert ask(gold.top_artists) == [(1, "Ann", 2), (2, "Bo", 2), (3, "Cy", 1)]


def test_pivots_include_columns_for_empty_clusters(ask):
    profile = {metric: means for metric, *means in ask(clusters.profile_transpose)}
    assert profile["avg_popularity"] == [10, 30, None, None]
    assert profile["avg_tempo"] == [90, 110, None, None]
    counts = {
        segment: counts for segment, *counts in ask(clusters.segment_cluster_pivot)
    }
    assert (counts.pop("Very Low"), counts.pop("Low")) == ([1, 0, 0, 0], [0, 2, 0, 0])
    assert list(counts.values()) == [[0, 0, 0, 0]] * 3


def test_cluster_means_and_quartiles(ask):
    means = ask(
        clusters.cluster_feature_means, "cluster", "cluster_size", "energy", "tempo"
    )
    assert means == [(0, 2, 0.5, 90), (1, 2, 0.5, 110)]
    varying_rows = [row for row in ask(clusters.centers_unpivot) if row[2:] != (0, 0.5)]
    assert varying_rows == [
        (0, "tempo", pytest.approx(-1), 90),
        (1, "tempo", pytest.approx(1), 110),
    ]
    box_stats = ask(clusters.center_box_stats, "feature", "q1", "median", "q3")
    [(feature, *quartiles)] = [row for row in box_stats if any(row[1:])]
    assert (len(box_stats), feature, quartiles) == (
        9,
        "tempo",
        pytest.approx([-0.5, 0, 0.5]),
    )


def test_genre_cluster_mix(ask):
    expected = [("folk", 0, 1, 0.5, 10), ("folk", 1, 1, 0.5, 30), ("jazz", 1, 1, 1, 30)]
    assert ask(clusters.genre_cluster_mix) == expected


def test_dated_track_aggregates(ask):
    metrics = ("track_count", "avg_popularity")
    release_columns = ("earliest_release", "latest_release")
    artists = ask(gold.dated_artist_popularity, "artists", *metrics, *release_columns)
    assert artists == [("Ann", 3, 20, 1999, 2001), ("Bo", 1, None, 2001, 2001)]
    assert ask(gold.dated_year_trends, "release_year", *metrics) == [
        (1999, 1, 10),
        (2001, 2, 40),
    ]
    assert ask(gold.dated_genre_analysis, "genres", *metrics) == [
        ("folk", 2, 25),
        ("jazz", 2, 55),
    ]


def test_label_phrase_frequency_normalizes_plurals(ask):
    terms = ask(exploration.label_phrase_frequency, "term", "term_count")
    assert terms == [("ballad", 2), ("bass", 1), ("blues", 1)]


def test_recommendation_overlap(spark, tmp_path):
    # Twenty recordings with six releases each: three folk, two jazz and one with a null genre.
    releases = make_tracks_from_points(make_blobs(20).repeat(6, axis=0))
    for i, release in enumerate(releases):
        release["track_genre"] = ["folk", "folk", "folk", "jazz", "jazz", None][i % 6]
        release["artists"] = ["Ann", "Bo", "", "Ann", "", None][i % 6]
    write_parquet(
        tmp_path / "raw_tracks.parquet", add_row_numbers(releases), schemas.RAW_TRACKS
    )
    assert sorted(
        similarity.recommendation_overlap(spark, str(tmp_path)).collect()
    ) == [
        ("", 20, 100, 0, 0, 100, 1),
        ("folk", 60, 300, 120, 20, 300, 1),
        ("jazz", 40, 200, 40, 20, 200, 1),
    ]


def test_handles_null_popularity_and_title_hash_collision(spark, tmp_path):
    # The second title is crafted to have the same 64-bit hash as the first.
    titles = ["Original title 1", "00000984@D}D.Rj0"]
    tracks = add_row_numbers(
        track("a", track_name=title, popularity=None) for title in titles
    )
    write_parquet(tmp_path / "raw_tracks.parquet", tracks, schemas.RAW_TRACKS)
    assert ingest.duplicate_audit(spark, str(tmp_path)).first().differing_columns == [
        "track_name"
    ]
    assert popularity.regression_metrics(spark, str(tmp_path)).collect() == [
        (0, 0, *[None] * 3)
    ]
    importances = popularity.feature_importance(spark, str(tmp_path)).collect()
    assert [row.importance for row in importances] == [0] * 11 and importances[
        0
    ].feature == "acousticness"
