"""DuckDB reference SQL for the `cleaning` queries."""

from tracklake.queries.inputs_sql import (
    CREDITS,
    DATED,
    NAN_TO_NULL,
    RELEASE_YEAR,
    SEGMENTS,
    SILVER,
)

SILVER_CLEAN = f"WITH {SILVER} FROM silver"

DATED_CLEAN = f"WITH {DATED} FROM silver"

_EMPTY_TO_NULL = ", ".join(
    f"nullif({name}, '') AS {name}"
    for name in ("track_id", "album_name", "track_name", "track_genre", "id", "name")
)

SILVER_CSV_EXPORT = f"WITH {SILVER} SELECT * REPLACE ({_EMPTY_TO_NULL}) FROM silver"

SILVER_JSON_EXPORT = SILVER_CLEAN

RELEASE_YEAR_PARSE = f"""
SELECT row_no, release_date, {RELEASE_YEAR} AS release_year FROM dated_tracks
"""

TRACK_ARTIST_CREDITS = f"""
WITH {SILVER}, {CREDITS} SELECT id, place::INT AS credit_no, artist FROM credits
"""

TRACK_GENRES = f"""
WITH {DATED} FROM (SELECT id, unnest(genres) AS genres FROM silver) WHERE genres <> ''
"""

FIRST_LISTINGS = f"""
SELECT * REPLACE ({NAN_TO_NULL}) FROM raw_tracks WHERE track_id IS NOT NULL
QUALIFY row_no = min(row_no) OVER (PARTITION BY track_id)
"""

CANONICAL_COLUMNS = """
SELECT row_no, track_id, track_name, track_id AS id, track_name AS name FROM raw_tracks
"""

DURATION_MINUTES = (
    "SELECT row_no, duration_ms, duration_ms / 60000 AS duration_min FROM raw_tracks"
)

SPLIT_ARTISTS = "SELECT row_no, string_split(artists, ', ') AS artists FROM raw_tracks"

RELEASE_STAMP = """
SELECT row_no, album_name, TIMESTAMP '2020-01-01' AS release_date, 2020 AS release_year
FROM raw_tracks
"""

POPULARITY_BUCKET = f"""
WITH {SILVER}, {SEGMENTS}
SELECT id, popularity, popularity_segment
FROM silver LEFT JOIN segments ON popularity BETWEEN lowest AND highest
"""
