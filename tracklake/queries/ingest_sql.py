"""DuckDB SQL equivalents of the `ingest` queries."""

from tracklake.queries.inputs_sql import (
    CREDITS,
    TYPE_CHECKS,
    IS_COMPLETE,
    LANDING,
    NAN_TO_NULL,
    LATEST_UPDATES,
    SILVER,
)
from tracklake.schemas import RAW_TRACKS, TRACK_COLUMNS

LANDING_SCAN = f"WITH {LANDING} FROM good_lines"

LANDING_VALIDATION = f"""
WITH {LANDING}
SELECT file_name, count(line_no) AS data_lines,
    count(*) FILTER (line = '') AS empty_lines,
    count(*) FILTER (line <> '' AND fields IS NULL) AS bad_shape,
    count(*) FILTER (fields IS NOT NULL AND NOT good) AS bad_type,
    count(*) FILTER (good AND fields[2] IS NULL) AS missing_id,
    count(*) FILTER (good AND fields[2] IS NOT NULL) AS usable_lines
FROM (SELECT DISTINCT file_name FROM landing_lines WHERE file_name LIKE '%.csv')
LEFT JOIN judged USING (file_name)
GROUP BY file_name
"""

LANDING_TYPE_INFERENCE = f"""
WITH {LANDING},
cells AS (
    SELECT file_name, unnest({RAW_TRACKS.names}) AS column_name, unnest(fields) AS cell
    FROM data_lines WHERE fields IS NOT NULL
)
SELECT file_name, column_name,
    CASE WHEN count(cell) = 0 THEN 'double'
        WHEN bool_and(cell IS NULL OR {TYPE_CHECKS["boolean"].format("cell")}) THEN 'boolean'
        WHEN bool_and(cell IS NULL OR {TYPE_CHECKS["bigint"].format("cell")}) THEN 'bigint'
        WHEN bool_and(cell IS NULL OR {TYPE_CHECKS["double"].format("cell")}) THEN 'double'
        ELSE 'string' END AS inferred_type,
    count(cell) AS value_count, count(*) - count(cell) AS null_count
FROM cells GROUP BY file_name, column_name
"""

BRONZE_LOAD = f"WITH {LANDING} SELECT * EXCLUDE (file_name, line_no) FROM loaded"

BRONZE_INGEST = f"WITH {SILVER} FROM bronze"

BRONZE_UPSERT = f"""
WITH {SILVER}, {LATEST_UPDATES},
kept AS (SELECT * EXCLUDE (row_no) FROM bronze),
pulled AS (SELECT * EXCLUDE (update_id, fetched_at) FROM newest)
SELECT *, 'untouched' AS change FROM kept ANTI JOIN pulled USING (track_id)
UNION ALL SELECT *, 'inserted' FROM pulled ANTI JOIN kept USING (track_id)
UNION ALL SELECT *, 'unchanged' FROM (FROM pulled INTERSECT FROM kept)
UNION ALL SELECT *, 'updated' FROM (FROM pulled EXCEPT FROM kept) SEMI JOIN kept USING (track_id)
"""

_CONFLICTING_COLUMN_EXPRS = ", ".join(
    f"if(count(DISTINCT [{name}]) > 1, '{name}', NULL)"
    for name in sorted(TRACK_COLUMNS)
)

DUPLICATE_AUDIT = f"""
SELECT track_id, count(*) AS row_count, min(row_no) AS first_row_no, max(row_no) AS last_row_no,
    first(popularity ORDER BY row_no) AS first_popularity,
    last(popularity ORDER BY row_no) AS last_popularity,
    count(DISTINCT nullif(track_genre, '')) AS genre_count,
    list_filter([{_CONFLICTING_COLUMN_EXPRS}], lambda name: name IS NOT NULL) AS differing_columns
FROM (SELECT * REPLACE ({NAN_TO_NULL}) FROM raw_tracks WHERE track_id IS NOT NULL)
GROUP BY track_id HAVING count(*) > 1
"""

LAYER_RECONCILIATION = f"""
WITH {SILVER}, {CREDITS},
stages(stage, rows_in, rows_kept) AS (
    SELECT 'keyed', count(*), count(track_id) FROM raw_tracks
    UNION ALL SELECT 'bronze', count(track_id), count(DISTINCT track_id) FROM raw_tracks
    UNION ALL SELECT 'silver', count(*), count(*) FROM silver
    UNION ALL SELECT 'artist_popularity', count(*), (SELECT count(DISTINCT id) FROM credits)
        FROM silver
    UNION ALL SELECT 'genre_analysis', count(*), count(nullif(track_genre, '')) FROM silver
    UNION ALL SELECT 'popularity_segments', count(*), count(*) FILTER (popularity BETWEEN 1 AND 100)
        FROM silver
    UNION ALL SELECT 'audio_features', count(*), count(*) FILTER ({IS_COMPLETE}) FROM silver
    UNION ALL SELECT 'popularity_model', count(*), count(popularity) FROM silver
)
SELECT *, rows_in - rows_kept AS rows_dropped FROM stages
"""
