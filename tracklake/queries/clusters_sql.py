"""DuckDB reference SQL for the `clusters` queries, based on the initial centers."""

from tracklake.queries.exploration_sql import BOX_STATS_CTES
from tracklake.queries.gold_sql import POPULARITY_AND_AUDIO_AVERAGES
from tracklake.queries.inputs_sql import SCALED, SEGMENTS, format_per_feature

_LABELLED = f"""{SCALED},
centers AS (SELECT *, rank() OVER (ORDER BY cluster) - 1 AS position FROM start_centers),
measured AS (
    SELECT *, (
        SELECT min({{
            distance: sqrt({format_per_feature("pow(t.z_{f} - c.{f}, 2)", " + ")}),
            cluster: c.cluster, position: c.position
        }})
        FROM centers c
    ) AS nearest
    FROM scaled t
),
labelled AS MATERIALIZED (SELECT *, nearest.* FROM measured)"""

COMPLETE_CASES = f"WITH {SCALED} SELECT id, {format_per_feature('{f}')} FROM scaled"

STANDARDIZE = (
    f"WITH {SCALED} SELECT id, {format_per_feature('z_{f} AS {f}')} FROM scaled"
)

CLUSTER_ASSIGN = f"WITH {_LABELLED} SELECT id, cluster, distance FROM labelled"

CLUSTER_COUNTS = f"""
WITH {_LABELLED} SELECT cluster, count(*) AS track_count FROM labelled GROUP BY cluster
"""

CLUSTER_PROFILE = f"""
WITH {_LABELLED}
SELECT cluster, count(*) AS cluster_size, {POPULARITY_AND_AUDIO_AVERAGES} FROM labelled GROUP BY cluster
"""

CLUSTER_FEATURE_MEANS = f"""
WITH {_LABELLED}
SELECT cluster, count(*) AS cluster_size, {format_per_feature("avg({f}) AS {f}")}
FROM labelled GROUP BY cluster
"""


def _per_cluster(agg_expr: str) -> str:
    return ", ".join(
        f"{agg_expr} FILTER (position = {i}) AS cluster_{i}" for i in range(5)
    )


PROFILE_TRANSPOSE = f"WITH {_LABELLED} " + " UNION ALL ".join(
    f"SELECT 'avg_{name}' AS metric, {_per_cluster(f'avg({name})')} FROM labelled"
    for name in (
        "popularity",
        "danceability",
        "energy",
        "acousticness",
        "valence",
        "tempo",
    )
)

SEGMENT_CLUSTER_PIVOT = f"""
WITH {_LABELLED}, {SEGMENTS}
SELECT popularity_segment, {_per_cluster("count(*)")}
FROM segments LEFT JOIN labelled ON popularity BETWEEN lowest AND highest
GROUP BY popularity_segment
"""

CENTERS_UNPIVOT = f"WITH {_LABELLED} " + format_per_feature(
    "SELECT cluster, '{f}' AS feature, avg(z_{f}) AS value, avg({f}) AS original_mean"
    " FROM labelled GROUP BY cluster",
    " UNION ALL ",
)

CENTER_BOX_STATS = f"""
WITH observed(series, x) AS (SELECT feature, value FROM ({CENTERS_UNPIVOT})), {BOX_STATS_CTES}
SELECT series AS feature, q1, median, q3, whisker_low, whisker_high, outlier_count FROM boxes
"""

GENRE_CLUSTER_MIX = f"""
WITH {_LABELLED}
SELECT track_genre, cluster, count(*) AS track_count,
    track_count / sum(track_count) OVER (PARTITION BY track_genre) AS genre_share,
    avg(popularity) AS avg_popularity
FROM labelled WHERE track_genre <> '' GROUP BY track_genre, cluster
"""
