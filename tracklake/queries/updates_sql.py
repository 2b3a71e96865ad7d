"""Batch DuckDB SQL that computes the final tables of the `updates` queries."""

from tracklake.queries.gold_sql import ARTIST_METRICS, BY_SEGMENT
from tracklake.queries.inputs_sql import (
    CLEANED_COLUMNS,
    CREDITS,
    IS_COMPLETE,
    LANDING,
    NAN_TO_NULL,
    LATEST_UPDATES,
    SEGMENTS,
    SILVER,
    UPDATED_SILVER,
    format_per_feature,
)
from tracklake.queries.similarity_sql import REQUESTED_PAIRS

_DISTINCT_UPDATES = (
    f"updates AS (SELECT DISTINCT * REPLACE ({NAN_TO_NULL}) FROM track_updates)"
)

ARTIST_POPULARITY_INCREMENTAL = f"""
WITH {UPDATED_SILVER}, {CREDITS} SELECT {ARTIST_METRICS} FROM credits GROUP BY artist
"""

STREAM_LANDING_BRONZE = f"WITH {LANDING} FROM loaded"

STREAM_SILVER_UPSERT = f"WITH {LATEST_UPDATES} SELECT {CLEANED_COLUMNS} FROM newest"

STREAM_POPULARITY_SEGMENTS = f"WITH {UPDATED_SILVER}, {SEGMENTS} {BY_SEGMENT}"

STREAM_INGEST_COUNTS = f"""
WITH {_DISTINCT_UPDATES}
SELECT date_trunc('hour', fetched_at) AS hour_start, count(*) AS record_count,
    count(DISTINCT track_id) AS track_count, count(*) - count(track_id) AS missing_id_count,
    count(*) FILTER (NOT ({IS_COMPLETE})) AS incomplete_count
FROM updates GROUP BY hour_start
"""

_CATALOGUE_Z_SCORES = format_per_feature(
    "({f} - (SELECT avg({f}) FROM complete))"
    " / (SELECT if(min({f}) = max({f}), 1, stddev_pop({f})) FROM complete) AS {f}"
)

STREAM_CLUSTER_ASSIGN = f"""
WITH {SILVER}, {_DISTINCT_UPDATES},
complete AS (FROM silver WHERE {IS_COMPLETE}),
scaled AS (
    SELECT update_id, track_id, {_CATALOGUE_Z_SCORES}
    FROM updates WHERE track_id IS NOT NULL AND {IS_COMPLETE}
)
SELECT update_id, track_id, nearest.cluster, nearest.distance FROM (
    SELECT *, (
        SELECT min({{
            distance: sqrt({format_per_feature("pow(u.{f} - c.{f}, 2)", " + ")}), cluster: c.cluster
        }})
        FROM start_centers c
    ) AS nearest
    FROM scaled u
)
"""

STREAM_REQUEST_RECOMMENDATIONS = f"""
WITH {REQUESTED_PAIRS}
SELECT request_id, track_id,
    if(track_id IN (SELECT id FROM scaled),
        coalesce(list(neighbor_id ORDER BY rank_no) FILTER (neighbor_id IS NOT NULL), []),
        NULL) AS similar_ids
FROM requests LEFT JOIN pairs ON seed_id = track_id AND rank_no <= n
GROUP BY request_id, track_id
"""
