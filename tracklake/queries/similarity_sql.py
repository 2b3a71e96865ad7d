"""Brute-force DuckDB SQL equivalents of the `similarity` queries."""

from tracklake.queries.inputs_sql import SCALED, format_per_feature

_DISTANCE = (
    f"sqrt({format_per_feature('(s.z_{f} - t.z_{f}) * (s.z_{f} - t.z_{f})', ' + ')})"
)

_RANKED_BY_POPULARITY = f"""{SCALED},
popular AS (
    SELECT row_number() OVER (ORDER BY popularity DESC NULLS LAST, id)::INT AS place, * FROM scaled
)"""


def build_neighbor_pairs_cte(seeds: str, count: str = "5") -> str:
    """Build a `pairs` CTE of each scaled seed's `count` nearest neighbors, excluding itself."""
    return f"""
pairs AS (
    SELECT seed_id, unnest(nearest, recursive := true),
        generate_subscripts(nearest, 1)::INT AS rank_no
    FROM (
        SELECT s.id AS seed_id,
            min({{distance: {_DISTANCE}, neighbor_id: t.id}}, {count}) AS nearest
        FROM scaled t JOIN ({seeds}) s ON s.id <> t.id GROUP BY s.id
    )
)"""


_RECOMMENDATION_PAIRS = build_neighbor_pairs_cte(
    "FROM popular WHERE place <= 1000 AND (SELECT count(*) FROM scaled) >= 100"
)

REQUESTED_PAIRS = f"""{SCALED},
requests AS (
    SELECT DISTINCT request_id, track_id, coalesce(n_recommendations, 5) AS n FROM similar_requests
),
demand AS (SELECT track_id, max(n) AS most FROM requests WHERE n > 0 GROUP BY track_id),
{build_neighbor_pairs_cte("FROM scaled JOIN demand USING (track_id)", "most")}"""

TOP_TRACKS = f"""
WITH {_RANKED_BY_POPULARITY}
SELECT place AS rank_no, id, name, artists, popularity FROM popular WHERE place <= 1000
"""

SIMILAR_TRACKS = f"""
WITH {_RANKED_BY_POPULARITY}, {build_neighbor_pairs_cte("FROM popular WHERE place = 1")}
SELECT seed_id, s.name AS seed_name, s.artists AS seed_artists, rank_no, t.id, t.name, t.artists,
    1 / (1 + distance) AS similarity_score
FROM pairs JOIN silver s ON s.id = seed_id JOIN silver t ON t.id = neighbor_id
"""

SIMILARITY_SCORE = f"""
WITH {_RANKED_BY_POPULARITY}
SELECT id, distance, 1 / (1 + distance) AS similarity_score
FROM (SELECT id, (SELECT {_DISTANCE} FROM popular s WHERE place = 1) AS distance FROM scaled t)
"""

TOP_TRACK_NEIGHBORS = f"""
WITH {_RANKED_BY_POPULARITY}, {build_neighbor_pairs_cte("FROM popular WHERE place <= 1000")}
SELECT seed_id AS id, rank_no, neighbor_id, distance FROM pairs
"""

TRACK_RECOMMENDATIONS = f"""
WITH {_RANKED_BY_POPULARITY}, {_RECOMMENDATION_PAIRS}
SELECT s.id AS track_id, s.name AS track_name, s.artists AS track_artists,
    list({{id: t.id, name: t.name, artists: t.artists}} ORDER BY rank_no) AS similar_tracks
FROM pairs JOIN silver s ON s.id = seed_id JOIN silver t ON t.id = neighbor_id
GROUP BY s.id, s.name, s.artists
"""

RECOMMENDATION_OVERLAP = f"""
WITH {_RANKED_BY_POPULARITY}, {_RECOMMENDATION_PAIRS}
SELECT coalesce(s.track_genre, '') AS track_genre,
    count(DISTINCT seed_id) AS seed_count, count(*) AS pair_count,
    count(*) FILTER (s.track_genre = nullif(t.track_genre, '')) AS same_genre,
    count(*) FILTER (s.artists = nullif(t.artists, '')) AS same_artists,
    count(*) FILTER ({format_per_feature("s.{f} = t.{f}", " AND ")}) AS same_audio,
    avg(1 / (1 + distance)) AS avg_similarity
FROM pairs JOIN bronze s ON s.track_id = seed_id JOIN bronze t ON t.track_id = neighbor_id
GROUP BY 1
"""

REQUEST_RECOMMENDATIONS = f"""
WITH {REQUESTED_PAIRS}
SELECT request_id, seed_id, rank_no, neighbor_id AS id, 1 / (1 + distance) AS similarity_score
FROM requests JOIN pairs ON seed_id = track_id AND rank_no <= n
"""
