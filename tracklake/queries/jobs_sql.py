"""DuckDB SQL that derives the expected results of the `jobs` queries from their inputs."""

from tracklake.queries import exploration_sql
from tracklake.queries.inputs_sql import (
    CLEANED_COLUMNS,
    CREDITS,
    IS_COMPLETE,
    LANDING,
    SEGMENTS,
    SILVER,
    UPDATED_SILVER,
    Z_SCORES,
)
from tracklake.queries.similarity_sql import build_neighbor_pairs_cte

_ROW_COUNTS = f"""{CREDITS},
sizes AS (
    SELECT count(*) AS tracks, count(popularity) AS labelled,
        count(*) FILTER ({IS_COMPLETE}) AS complete,
        count(*) FILTER (popularity BETWEEN 1 AND 100) AS segmented,
        count(*) FILTER ({IS_COMPLETE} AND popularity BETWEEN 1 AND 100) AS complete_segmented,
        count(DISTINCT nullif(track_genre, '')) AS genres,
        count(nullif(track_genre, '')) AS with_genre,
        (SELECT count(DISTINCT artist) FROM credits) AS artists,
        (SELECT count(*) FROM credits) AS credits,
        (
            SELECT sum(n)::BIGINT
            FROM (SELECT count(*) AS n FROM credits GROUP BY artist ORDER BY n DESC LIMIT 15)
        ) AS top_credits
    FROM silver
)"""

FULL_RUN = f"""
WITH {LANDING}, silver AS (SELECT {CLEANED_COLUMNS} FROM loaded), {_ROW_COUNTS}
SELECT layer, output_name, if(enough, 'written', 'skipped') AS status, if(enough, n, 0) AS row_count
FROM sizes, LATERAL (VALUES
    ('bronze', 'tracks', tracks > 0, tracks),
    ('silver', 'tracks', tracks > 0, tracks),
    ('gold', 'artist_popularity', tracks > 0, artists),
    ('gold', 'year_trends', tracks > 0, 1),
    ('gold', 'popularity_segments', tracks > 0, 5),
    ('gold', 'track_recommendations', complete >= 100, least(complete, 1000)),
    ('gold', 'audio_clusters_track_clusters', complete >= 1000, complete),
    ('gold', 'audio_clusters_cluster_profile', complete >= 1000, 5),
    ('gold', 'audio_clusters_cluster_centers', complete >= 1000, 5),
    ('model', 'kmeans_audio_clusters', complete >= 100, complete),
    ('model', 'popularity_predictor', labelled > 0, labelled)
) AS outputs(layer, output_name, enough, n)
"""

GOLD_REFRESH = f"""
WITH {SILVER}, {_ROW_COUNTS}
SELECT table_name, if(enough, 'written', 'skipped') AS status,
    if(enough, n, 0) AS row_count, if(enough, total, NULL) AS track_total
FROM sizes, LATERAL (VALUES
    ('artist_popularity', tracks > 0, artists, credits),
    ('genre_analysis', tracks > 0, genres, with_genre),
    ('year_trends', tracks > 0, 1, tracks),
    ('popularity_segments', tracks > 0, 5, segmented),
    ('track_recommendations', complete >= 100, least(complete, 1000), NULL),
    ('audio_clusters_track_clusters', complete >= 1000, complete, NULL),
    ('audio_clusters_cluster_profile', complete >= 1000, 5, complete),
    ('audio_clusters_cluster_centers', complete >= 1000, 5, NULL)
) AS outputs(table_name, enough, n, total)
"""

REPORT_TABLES = f"""
WITH {SILVER}, {_ROW_COUNTS}
SELECT chart, if(enough, 'generated', 'skipped') AS status,
    if(enough, n, 0) AS row_count, if(enough, total, NULL) AS track_total
FROM sizes, LATERAL (VALUES
    ('artist_popularity', artists > 0, least(artists, 15), top_credits),
    ('artist_track_clusters', artists >= 5, artists, credits),
    ('yearly_trends', tracks > 0, 1, tracks),
    ('popularity_segments', tracks > 0, 5, segmented),
    ('popularity_segment_pie', tracks > 0, 5, segmented),
    ('audio_clusters', complete >= 1000, 5, complete),
    ('cluster_profiles', complete >= 1000, 6, NULL),
    ('cluster_by_popularity_segment', complete >= 1000, 5, complete_segmented),
    ('audio_cluster_centers_boxplot', complete >= 1000, 9, NULL)
) AS outputs(chart, enough, n, total)
"""

EXPLORATION_REPORT = f"WITH {SILVER} " + " UNION ALL ".join(
    f"""
    SELECT '{section}' AS section, (SELECT count(*) FROM ({query})) AS row_count,
        count(*) AS tracks_used
    FROM silver WHERE {predicate}"""
    for section, query, predicate in (
        ("table_summary", exploration_sql.TABLE_SUMMARY, "true"),
        ("missing_values", exploration_sql.MISSING_VALUES, "true"),
        ("describe_numeric", "FROM range(17)", "true"),
        (
            "popularity_histogram",
            exploration_sql.POPULARITY_HISTOGRAM,
            "popularity IS NOT NULL",
        ),
        (
            "popularity_density",
            exploration_sql.POPULARITY_DENSITY,
            "popularity IS NOT NULL",
        ),
        (
            "duration_histogram",
            exploration_sql.DURATION_HISTOGRAM,
            "duration_ms IS NOT NULL",
        ),
        ("feature_correlation", exploration_sql.FEATURE_CORRELATION, IS_COMPLETE),
        (
            "explicit_box_stats",
            exploration_sql.EXPLICIT_BOX_STATS,
            "explicit IS NOT NULL AND popularity IS NOT NULL",
        ),
        ("explicit_share", exploration_sql.EXPLICIT_SHARE, "explicit IS NOT NULL"),
        ("frequent_artists", exploration_sql.FREQUENT_ARTISTS, "artists IS NOT NULL"),
        (
            "genre_word_frequency",
            exploration_sql.GENRE_WORD_FREQUENCY,
            "track_genre IS NOT NULL",
        ),
    )
)

LAYER_COUNTS = f"""
WITH {SILVER}, {_ROW_COUNTS}
SELECT coalesce(layer, 'total') AS layer,
    sum(outputs)::BIGINT AS output_count, sum(records)::BIGINT AS record_count
FROM sizes, LATERAL (VALUES
    ('bronze', 1, tracks),
    ('silver', 1, tracks),
    ('gold', if(tracks > 0, 4, 0), if(tracks > 0, artists + genres + 1 + 5, 0)),
    ('model', 0, 0)
) AS layers(layer, outputs, records)
GROUP BY ROLLUP (layers.layer)
"""

_SEEDS = """
FROM scaled WHERE (SELECT count(*) FROM scaled) >= 100
ORDER BY popularity DESC NULLS LAST, id LIMIT 1000"""

UPDATE_RUN = f"""
WITH {UPDATED_SILVER}, {CREDITS}, {SEGMENTS},
scaled AS MATERIALIZED (SELECT *, {Z_SCORES} FROM silver WHERE {IS_COMPLETE}),
{build_neighbor_pairs_cte(_SEEDS)},
figures AS (
    SELECT 'tracks' AS table_name, 'all' AS row_key, count(*) AS track_count,
        avg(energy) AS avg_energy, NULL::VARCHAR[] AS similar_ids
    FROM silver HAVING count(*) > 0
    UNION ALL SELECT 'artist_popularity', artist, count(*), avg(energy), NULL
        FROM credits GROUP BY artist
    UNION ALL SELECT 'genre_analysis', track_genre, count(*), avg(energy), NULL
        FROM silver WHERE track_genre <> '' GROUP BY track_genre
    UNION ALL SELECT 'year_trends', release_year::VARCHAR, count(*), avg(energy), NULL
        FROM silver GROUP BY release_year
    UNION ALL SELECT 'popularity_segments', popularity_segment, count(id), avg(energy), NULL
        FROM segments LEFT JOIN silver ON popularity BETWEEN lowest AND highest
        WHERE EXISTS (FROM silver) GROUP BY popularity_segment
    UNION ALL SELECT 'track_recommendations', seed_id, NULL, NULL,
        list(neighbor_id ORDER BY rank_no) FROM pairs GROUP BY seed_id
)
SELECT unnest(if(table_name = 'tracks', ['bronze', 'silver', 'export'], ['gold', 'export']))
    AS layer, *
FROM figures
UNION ALL (
    SELECT 'chart', table_name, row_key, track_count, NULL, NULL FROM figures
    WHERE table_name = 'artist_popularity' ORDER BY track_count DESC, row_key LIMIT 15
)
"""
