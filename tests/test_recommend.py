from collections import Counter

import pytest

from tests.builders import (
    make_blobs,
    make_request,
    make_requests_df,
    make_silver_df,
    track,
    make_tracks_from_points,
)
from tests.compare import run_sql
from tracklake import InsufficientData
from tracklake.operators import recommend
from tracklake.operators.scaling import Catalogue
from tracklake.plans.requests import answer_request_table
from tracklake.queries import cleaning_sql, similarity


@pytest.fixture(scope="module")
def tracks(spark):
    tempos = {"a": 100.0, "c": 100.0, "b": 100.0, "far": 200.0, "incomplete": None}
    return make_silver_df(
        spark, *(track(track_id, tempo=tempo) for track_id, tempo in tempos.items())
    )


def test_identical_features_score_one_and_seed_is_excluded(tracks):
    rows = recommend.similar_tracks(Catalogue.of(tracks), "b", count=9).collect()
    assert [(row.seed_id, row.rank_no, row.id) for row in rows] == [
        ("b", 1, "a"),
        ("b", 2, "c"),
        ("b", 3, "far"),
    ]
    assert [row.similarity_score for row in rows] == [
        1,
        1,
        pytest.approx(1 / (1 + 4 / 3**0.5)),
    ]


@pytest.mark.parametrize("track_id", [None, "B", "incomplete"])
def test_invalid_seed_falls_back_to_valid_track_and_reports_its_id(tracks, track_id):
    catalogue = Catalogue.of(tracks.select("id", "tempo"))
    row = recommend.similar_tracks(catalogue, track_id).first()
    assert row.seed_id in {"a", "b", "c", "far"} - {row.id}
    assert (row.seed_name, row.name, row.artists) == ("Unknown", "Unknown", ["Unknown"])


def test_recommendations_require_100_complete_tracks(spark):
    def get_recommendations(num_tracks):
        catalogue = Catalogue.of(
            make_silver_df(spark, *make_tracks_from_points(make_blobs(num_tracks)))
        )
        return recommend.track_recommendations(catalogue).collect()

    with pytest.raises(InsufficientData):
        get_recommendations(99)
    assert [len(row.similar_tracks) for row in get_recommendations(100)] == [5] * 100


def test_requests_are_deduplicated_and_invalid_ones_quarantined_with_reason(
    spark, lake, tracks
):
    requests_df = make_requests_df(
        spark,
        *[make_request(1, "a", 1)] * 2,
        make_request(2, "a"),
        make_request(3, "far", 2**31 - 1),
        make_request(4, "b", -3),
        *(
            make_request(request_id, track_id)
            for request_id, track_id in enumerate([None, "A", "incomplete"], 5)
        ),
    )
    responses_df = answer_request_table(lake, requests_df, tracks).select(
        "request_id", "similar.id"
    )
    assert sorted(responses_df.collect()) == [
        (1, ["b"]),
        (2, ["b", "c", "far"]),
        (3, ["a", "b", "c"]),
        (4, []),
        *((request_id, None) for request_id in (5, 6, 7)),
    ]
    rejected_df = (
        lake.quarantine("similar_requests").read().select("request_id", "reason")
    )
    assert dict(rejected_df.collect()) == {5: "missing", 6: "unknown", 7: "incomplete"}


def test_random_seed_tracks_are_uniform_and_deterministic(spark, monkeypatch):
    monkeypatch.setattr(recommend, "TRACKS_PER_BUCKET", 100)
    tracks = spark.range(300).selectExpr("'t' || id AS id")
    requests_df = spark.range(30_000).selectExpr(
        "id AS request_id", "string(NULL) AS track_id"
    )
    seeds, repartitioned_seeds = (
        dict(
            recommend.resolve_seeds(requests_df, df)
            .select("request_id", "seed_id")
            .collect()
        )
        for df in (tracks, tracks.repartition(3))
    )
    seed_counts = Counter(seeds.values())
    assert seeds == repartitioned_seeds
    assert (
        len(seed_counts) == 300
        and 55 < min(seed_counts.values())
        and max(seed_counts.values()) < 160
    )


def test_seed_is_null_when_there_are_no_tracks(spark, tracks):
    seeds_df = recommend.resolve_seeds(
        make_requests_df(spark, make_request(1, "a")), tracks.where("false")
    )
    assert seeds_df.collect() == [(1, "a", False, None, None, None)]


def test_lookup_preserves_known_ids_and_returns_seed_metadata(spark, data_dir):
    _, tracks = run_sql(
        data_dir, f"SELECT id, name, artists FROM ({cleaning_sql.SILVER_CLEAN})"
    )
    _, requests = run_sql(
        data_dir, "SELECT DISTINCT request_id, track_id FROM similar_requests"
    )
    tracks_by_id = {row[0]: row for row in tracks}
    rows = sorted(similarity.track_lookup(spark, data_dir).collect())
    assert [row[:2] for row in rows] == sorted(requests)
    for row in rows:
        assert (
            row.found
            == (row.requested_id in tracks_by_id)
            == (row.seed_id == row.requested_id)
        )
        assert row[3:] == tracks_by_id[row.seed_id]
