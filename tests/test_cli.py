import json

import pytest

from tests.builders import (
    make_blobs,
    make_csv_line,
    add_row_numbers,
    make_request,
    track,
    make_tracks_from_points,
    update,
    write_csv,
    write_parquet,
)
from tracklake import Lake
from tracklake.cli import main
from tracklake.schemas import RAW_TRACKS, SIMILAR_REQUESTS, TRACK_UPDATES
from tracklake.sources.records import RecordStore


def run(lake, command, *args):
    return main([command, "--lake", lake.root, *map(str, args)])


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    """Return a lake populated by a full batch run on 120 tracks."""
    base_dir = tmp_path_factory.mktemp("run")
    write_csv(
        base_dir / "landing" / "a.csv",
        *(make_csv_line(**row) for row in make_tracks_from_points(make_blobs(120))),
    )
    lake = Lake(spark, str(base_dir / "lake"))
    assert run(lake, "run", base_dir / "landing") == 0
    return lake


def test_run_command_builds_every_layer(built, capsys):
    assert built.stored_names("model") == [
        "kmeans_audio_clusters",
        "popularity_predictor",
    ]
    assert {"silver_tracks", "track_recommendations"} < set(
        built.stored_names("export")
    )
    assert len(built.stored_names("report")) == 5
    assert run(built, "counts") == 0
    assert "|bronze|1|120|" in capsys.readouterr().out.replace(" ", "")


def test_similar_lists_requested_number_of_tracks(built, capsys):
    assert run(built, "similar", "--track", "t000007", "-n", 3) == 0
    assert capsys.readouterr().out.count("t000007") == 3


def test_score_and_records_commands_use_batch_outputs(built, tmp_path):
    new_tracks = add_row_numbers([track("a"), track("b", tempo=None)])
    write_parquet(tmp_path / "new.parquet", new_tracks, RAW_TRACKS)
    assert run(built, "score", tmp_path / "new.parquet") == 0
    assert [
        built.table("scores", n).read().count() for n in built.stored_names("model")
    ] == [1, 2]
    assert run(built, "records") == 0
    assert RecordStore(built).read("music:gold:track_recommendations:t").count() == 120


def test_label_and_request_streams_use_batch_outputs(built, tmp_path):
    write_parquet(
        tmp_path / "updates" / "1.parquet", [update(1, 1, "new")], TRACK_UPDATES
    )
    write_parquet(
        tmp_path / "requests" / "1.parquet",
        [make_request(1, "t000001")],
        SIMILAR_REQUESTS,
    )
    assert run(built, "stream-labels", tmp_path / "updates") == 0
    assert run(built, "stream-requests", tmp_path / "requests") == 0
    assert built.gold("update_clusters").read().first().cluster in range(5)
    assert len(built.gold("request_answers").read().first().similar_ids) == 5


def test_stages_can_run_individually(lake, tmp_path):
    write_parquet(
        tmp_path / "export.parquet",
        add_row_numbers([track("a"), track("b")]),
        RAW_TRACKS,
    )
    write_parquet(tmp_path / "updates.parquet", [update(1, 1, "c")], TRACK_UPDATES)
    assert run(lake, "ingest", tmp_path / "export.parquet") == 0
    assert run(lake, "merge", tmp_path / "updates.parquet") == 0
    assert run(lake, "silver") == 0
    assert run(lake, "gold", "--products", "year_trends") == 0
    assert run(lake, "report") == 0
    assert lake.table("report", "yearly_trends").read().collect() == [(2020, 3)]


def test_updates_propagate_to_reports_and_survive_silver_rebuild(lake, tmp_path):
    def get_reported_artists():
        assert run(lake, "report") == 0
        return [
            row.artists
            for row in lake.table("report", "artist_popularity").read().collect()
        ]

    write_parquet(
        tmp_path / "export.parquet",
        add_row_numbers([track("a", artists="Old")]),
        RAW_TRACKS,
    )
    write_parquet(
        tmp_path / "new.parquet", [update(2, 2, "a", artists="New")], TRACK_UPDATES
    )
    write_parquet(
        tmp_path / "late.parquet", [update(1, 1, "a", artists="Late")], TRACK_UPDATES
    )
    assert run(lake, "ingest", tmp_path / "export.parquet") == 0
    assert run(lake, "gold", "--products", "artist_popularity") == 0
    assert run(lake, "update", tmp_path / "new.parquet") == 0
    assert get_reported_artists() == ["New"]

    assert run(lake, "silver") == run(lake, "update", tmp_path / "late.parquet") == 0
    assert run(lake, "records") == 0
    record = json.loads(RecordStore(lake).read("music:clean:").first().record_value)
    assert (len(record), record["artists"]) == (26, ["New"])

    assert (
        run(
            lake, "update-all", tmp_path / "late.parquet", "--exports", tmp_path / "out"
        )
        == 0
    )
    exported = lake.spark.read.csv(
        f"{tmp_path}/out/silver_tracks", header=True, escape='"'
    ).first()
    assert (len(exported), exported.artists) == (26, '["New"]')


def test_preview_shows_first_records_of_layer(built, capsys):
    assert run(built, "preview", "bronze") == 0
    assert run(built, "preview", "silver", "tracks", "-n", 2) == 0
    output = capsys.readouterr().out
    assert [output.count(f"t00000{n}") for n in (1, 4, 5)] == [3, 1, 0]
    assert run(built, "preview", "platinum") == 1


def test_export_writes_to_requested_path(built, tmp_path):
    assert run(built, "export", "gold", "year_trends", "--to", tmp_path / "years") == 0
    assert (
        built.spark.read.csv(str(tmp_path / "years"), header=True).first().track_count
        == "120"
    )
    assert run(built, "export", "gold", "year_trends", "--to", tmp_path) == 1


def test_training_with_no_save_leaves_stored_models_unchanged(built):
    def get_latest_versions():
        return [
            built.table(layer, name).latest()
            for layer in ("model", "evaluation")
            for name in built.stored_names(layer)
        ]

    versions_before = get_latest_versions()
    assert run(built, "train-clusters", "-k", 2, "--no-save") == 0
    assert (
        run(built, "train-popularity", "--trees", 2, "--max-depth", 2, "--no-save") == 0
    )
    assert get_latest_versions() == versions_before


def test_job_fails_when_input_is_missing(lake, tmp_path, caplog):
    assert run(lake, "bronze", tmp_path) == 1
    assert run(lake, "gold") == 1
    assert "no *.csv file" in caplog.text and "nothing is stored" in caplog.text
