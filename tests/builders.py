"""Builders for small test inputs. All tracks, names and ids are synthetic."""

import datetime
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tracklake.operators.clean import clean_columns
from tracklake.operators.scaling import Catalogue, Scaler
from tracklake.schemas import (
    AUDIO_FEATURES,
    RAW_TRACKS,
    SIMILAR_REQUESTS,
    TRACK_UPDATES,
)
from tracklake.sources.scratch import materialize

NAN = float("nan")
BASE_TIMESTAMP = datetime.datetime(2025, 3, 9)
CSV_HEADER = "," + ",".join(RAW_TRACKS.names[1:])

_DEFAULT_TRACK = {
    "artists": "Ann",
    "album_name": "Album",
    "track_name": "Title",
    "popularity": 50,
    "duration_ms": 60000,
    "explicit": False,
    "key": 1,
    "mode": 0,
    "time_signature": 4,
    "track_genre": "folk",
    **dict.fromkeys(AUDIO_FEATURES, 0.5),
}


def track(track_id, **fields) -> dict:
    return {**_DEFAULT_TRACK, "track_id": track_id, **fields}


def update(update_id, offset_hours, track_id, **fields) -> dict:
    fetched_at = BASE_TIMESTAMP + datetime.timedelta(hours=offset_hours)
    return track(track_id, update_id=update_id, fetched_at=fetched_at, **fields)


def make_request(request_id, track_id, n=None) -> dict:
    return dict(zip(SIMILAR_REQUESTS.names, (request_id, BASE_TIMESTAMP, track_id, n)))


def make_csv_line(track_id, **fields) -> str:
    """Build a raw CSV line. Fields are written verbatim, so the caller must handle quoting."""
    values = {"row_no": 0, **track(track_id, **fields)}
    return ",".join(str(values[name]) for name in RAW_TRACKS.names)


def write_csv(path, *lines: str, end="\n") -> None:
    path.parent.mkdir(exist_ok=True)
    path.write_bytes("".join(line + end for line in (CSV_HEADER, *lines)).encode())


def write_parquet(path, rows: list[dict], schema) -> None:
    path.parent.mkdir(exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)


def make_df(spark, rows: Iterable[dict], schema) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def add_row_numbers(tracks: Iterable[dict]) -> list[dict]:
    return [{"row_no": row_no, **row} for row_no, row in enumerate(tracks)]


def make_raw_df(spark, *tracks: dict) -> DataFrame:
    return make_df(spark, add_row_numbers(tracks), RAW_TRACKS)


def make_silver_df(spark, *tracks: dict) -> DataFrame:
    return clean_columns(make_raw_df(spark, *tracks))


def make_updates_df(spark, *updates: dict) -> DataFrame:
    return make_df(spark, updates, TRACK_UPDATES)


def make_requests_df(spark, *requests: dict) -> DataFrame:
    return make_df(spark, requests, SIMILAR_REQUESTS)


def make_blobs(
    n_points: int, groups: int = 5, dimensions: int = 9, spread: float = 1.0
) -> np.ndarray:
    """Generate Gaussian clusters, where point i belongs to cluster `i % groups`."""
    rng = np.random.default_rng(n_points)
    centers = rng.normal(0, 2, (groups, dimensions))
    return centers[np.arange(n_points) % groups] + rng.normal(
        0, spread, (n_points, dimensions)
    )


def make_track_ids(count: int) -> list[str]:
    return [f"t{i:06d}" for i in range(count)]


def make_tracks_from_points(points: np.ndarray) -> list[dict]:
    """Build tracks with `points` as audio features, varying artist, popularity and explicit."""
    return [
        track(
            track_id,
            artists=f"Artist {i % 7 * (i % 3)}",
            popularity=i % 101,
            explicit=i % 4 == 0,
            **dict(zip(AUDIO_FEATURES, point)),
        )
        for i, (track_id, point) in enumerate(
            zip(make_track_ids(len(points)), points.tolist())
        )
    ]


def make_catalogue(spark, points: np.ndarray) -> Catalogue:
    """Build a catalogue with the unscaled `points` as vectors, partitioned across a few files."""
    table = pa.table(
        {"id": make_track_ids(len(points)), "vector": points.astype(float).tolist()}
    )
    tracks_df = materialize(spark.createDataFrame(table).repartition(3))
    return Catalogue(tracks_df, Scaler([], [], [], len(points)))
