"""DuckDB SQL equivalents of the `gold` queries."""

from tracklake.queries.inputs_sql import CREDITS, DATED, SEGMENTS, SILVER

_AUDIO_FEATURE_AVERAGES = """
    avg(danceability) AS avg_danceability, avg(energy) AS avg_energy,
    avg(acousticness) AS avg_acousticness"""

ARTIST_METRICS = f"""
    artist AS artists, count(*) AS track_count, avg(popularity) AS avg_popularity,
    avg(duration_min) AS avg_duration, {_AUDIO_FEATURE_AVERAGES}, avg(explicit::INT) AS explicit_track_ratio"""

POPULARITY_AND_AUDIO_AVERAGES = f"""
    avg(popularity) AS avg_popularity, {_AUDIO_FEATURE_AVERAGES},
    avg(valence) AS avg_valence, avg(tempo) AS avg_tempo"""

BY_SEGMENT = f"""
SELECT popularity_segment, count(id) AS track_count, {_AUDIO_FEATURE_AVERAGES}, avg(valence) AS avg_valence,
    avg(tempo) AS avg_tempo, avg(explicit::INT) AS explicit_ratio
FROM segments LEFT JOIN silver ON popularity BETWEEN lowest AND highest
GROUP BY segment_no, popularity_segment ORDER BY segment_no
"""

SHARE_PCT = (
    "round_even(1000 * track_count / nullif(sum(track_count) OVER (), 0), 0) / 10"
)

_BY_YEAR = f"""
SELECT release_year, count(*) AS track_count, avg(popularity) AS avg_popularity,
    avg(duration_min) AS avg_duration, {_AUDIO_FEATURE_AVERAGES}, avg(valence) AS avg_valence,
    avg(explicit::INT) AS explicit_ratio
FROM silver WHERE release_year IS NOT NULL GROUP BY release_year ORDER BY release_year
"""

ARTIST_POPULARITY = f"""
WITH {SILVER}, {CREDITS}
SELECT {ARTIST_METRICS}, min(release_date) AS earliest_release, max(release_date) AS latest_release
FROM credits GROUP BY artist ORDER BY track_count DESC, artist
"""

YEAR_TRENDS = f"WITH {SILVER} {_BY_YEAR}"

GENRE_ANALYSIS = f"""
WITH {SILVER}
SELECT track_genre AS genres, count(*) AS track_count, {POPULARITY_AND_AUDIO_AVERAGES}
FROM silver WHERE track_genre <> '' GROUP BY track_genre ORDER BY track_count DESC, genres
"""

GENRE_ANALYSIS_ALL_LISTINGS = f"""
WITH {SILVER}
SELECT genres, count(*) AS track_count, count(*) FILTER (genres = track_genre) AS kept_count,
    {POPULARITY_AND_AUDIO_AVERAGES}
FROM (SELECT DISTINCT track_id, track_genre AS genres FROM raw_tracks WHERE track_genre <> '')
JOIN silver USING (track_id) GROUP BY genres
"""

POPULARITY_SEGMENTS = f"WITH {SILVER}, {SEGMENTS} {BY_SEGMENT}"

DATED_ARTIST_POPULARITY = f"""
WITH {DATED}, {CREDITS}
SELECT {ARTIST_METRICS}, min(release_year) AS earliest_release, max(release_year) AS latest_release
FROM credits GROUP BY artist ORDER BY track_count DESC, artist
"""

DATED_YEAR_TRENDS = f"WITH {DATED} {_BY_YEAR}"

DATED_GENRE_ANALYSIS = f"""
WITH {DATED}
SELECT genre AS genres, count(*) AS track_count, {POPULARITY_AND_AUDIO_AVERAGES}
FROM (SELECT unnest(genres) AS genre, * FROM silver)
WHERE genre <> '' GROUP BY genre ORDER BY track_count DESC, genre
"""

TOP_ARTISTS = f"""
SELECT row_number() OVER (ORDER BY track_count DESC, artists)::INT AS rank_no, artists, track_count
FROM ({ARTIST_POPULARITY}) QUALIFY rank_no <= 15
"""

RELEASES_BY_YEAR = (
    f"SELECT release_year, track_count FROM ({DATED_YEAR_TRENDS}) ORDER BY 1"
)

SEGMENT_SHARE = f"""
WITH {SEGMENTS}
SELECT segment_no, popularity_segment, track_count, {SHARE_PCT} AS share_pct
FROM segments JOIN ({POPULARITY_SEGMENTS}) USING (popularity_segment) ORDER BY segment_no
"""

GOLD_CSV_EXPORT = " UNION ALL ".join(
    f"""
    SELECT '{table_name}' AS table_name, {key_column}::VARCHAR AS row_key, track_count,
        avg_danceability, avg_energy, avg_acousticness
    FROM ({query})"""
    for table_name, key_column, query in (
        ("artist_popularity", "artists", ARTIST_POPULARITY),
        ("genre_analysis", "genres", GENRE_ANALYSIS),
        ("year_trends", "release_year", YEAR_TRENDS),
        ("popularity_segments", "popularity_segment", POPULARITY_SEGMENTS),
    )
)
