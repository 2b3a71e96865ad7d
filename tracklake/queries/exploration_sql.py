"""DuckDB SQL equivalents of the `exploration` queries."""

from tracklake.queries.gold_sql import SHARE_PCT
from tracklake.queries.inputs_sql import IS_COMPLETE, SILVER, format_per_feature
from tracklake.schemas import AUDIO_FEATURES, SILVER_TRACKS

_COLUMN_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{field.name}', '{field.dataType.simpleString()}', count(*), 26, count({field.name})"
    " FROM silver"
    for field in SILVER_TRACKS
)

TABLE_SUMMARY = f"""
WITH {SILVER},
counts(column_name, data_type, row_count, column_count, non_null_count) AS ({_COLUMN_COUNTS_SQL})
SELECT *, row_count - non_null_count AS missing_count,
    100 * missing_count / nullif(row_count, 0) AS missing_pct
FROM counts
"""

MISSING_VALUES = f"""
SELECT row_number() OVER (ORDER BY missing_count DESC, column_name)::INT AS rank_no,
    column_name, missing_count
FROM ({TABLE_SUMMARY}) WHERE missing_count > 0
"""

DESCRIBE_NUMERIC = f"""
WITH {SILVER}
SELECT column_name, count(x) AS value_count, avg(x) AS mean, stddev_samp(x) AS std,
    min(x) AS min_value, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
    quantile_cont(x, 0.75) AS q3, max(x) AS max_value
FROM (FROM silver UNION ALL BY NAME SELECT NULL AS id) UNPIVOT INCLUDE NULLS (x FOR column_name IN (
    row_no, popularity, duration_ms, key, mode, time_signature, {format_per_feature("{f}")},
    duration_min, release_year
))
GROUP BY column_name
"""


def _histogram(column: str, num_bins: int, unit_divisor: int) -> str:
    return f"""
WITH {SILVER},
doubled AS (SELECT 2 * {column}::HUGEINT AS x FROM silver WHERE {column} IS NOT NULL),
bins AS (
    SELECT unnest(range({num_bins}))::INT AS bin_no, if(min(x) = max(x), {unit_divisor}, 0) AS margin,
        min(x) - margin AS low, max(x) + margin - low AS span
    FROM doubled HAVING count(*) > 0
)
SELECT bin_no, (low + bin_no * span / {num_bins}) / {2 * unit_divisor} AS bin_start,
    (low + (bin_no + 1) * span / {num_bins}) / {2 * unit_divisor} AS bin_end, count(x) AS track_count
FROM bins LEFT JOIN doubled ON (x - low) * {num_bins} >= bin_no * span
    AND ((x - low) * {num_bins} < (bin_no + 1) * span OR bin_no = {num_bins - 1})
GROUP BY ALL ORDER BY bin_no
"""


POPULARITY_HISTOGRAM = _histogram("popularity", 30, 1)

DURATION_HISTOGRAM = _histogram("duration_ms", 50, 60000)

POPULARITY_DENSITY = f"""
WITH {SILVER},
grid AS (
    SELECT unnest(range(200))::INT AS point_no, count(popularity) AS n, min(popularity) AS low,
        max(popularity) - low AS span, stddev_samp(popularity) * pow(n, -0.2) AS h
    FROM silver HAVING span > 0
),
curve AS (
    SELECT *, (
        SELECT avg(exp(-pow((low + point_no * span / 199 - popularity) / h, 2) / 2)) FROM silver
    ) / (h * sqrt(2 * pi())) AS density
    FROM grid
)
SELECT point_no, low + point_no * span / 199 AS x, density, density * n * span / 30 AS scaled_count
FROM curve ORDER BY point_no
"""

_PAIRS = ", ".join(
    f"{{feature_a: '{a}', feature_b: '{b}', correlation:"
    f" if(min({a}) < max({a}) AND min({b}) < max({b}), corr({a}, {b}), NULL)}}"
    for a in AUDIO_FEATURES
    for b in AUDIO_FEATURES
)

FEATURE_CORRELATION = f"""
WITH {SILVER}
SELECT unnest([{_PAIRS}], recursive := true), count(*) AS track_count
FROM silver WHERE {IS_COMPLETE}
"""

# Box plot statistics. Expects a table named `observed` with columns `series` and `x`.
BOX_STATS_CTES = """
placed AS (
    SELECT *, quantile_cont(x, 0.25) OVER own AS q1, quantile_cont(x, 0.5) OVER own AS median,
        quantile_cont(x, 0.75) OVER own AS q3,
        x NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS is_outlier
    FROM observed WINDOW own AS (PARTITION BY series)
),
boxes AS (
    SELECT series, count(*) AS track_count, q1, median, q3,
        least(q1, min(x) FILTER (NOT is_outlier)) AS whisker_low,
        greatest(q3, max(x) FILTER (NOT is_outlier)) AS whisker_high,
        count(*) FILTER (is_outlier) AS outlier_count,
        coalesce(list(DISTINCT x ORDER BY x) FILTER (is_outlier), []) AS outlier_values
    FROM placed GROUP BY series, q1, median, q3
)"""

EXPLICIT_BOX_STATS = f"""
WITH {SILVER},
observed(series, x) AS (
    SELECT explicit, popularity FROM silver WHERE explicit IS NOT NULL AND popularity IS NOT NULL
),
{BOX_STATS_CTES}
SELECT * RENAME (series AS explicit) FROM boxes
"""

EXPLICIT_SHARE = f"""
WITH {SILVER}
SELECT explicit, if(explicit, 'Explicit', 'Non-Explicit') AS label, count(*) AS track_count,
    {SHARE_PCT} AS share_pct
FROM silver WHERE explicit IS NOT NULL GROUP BY explicit
"""

FREQUENT_ARTISTS = f"""
WITH {SILVER}
SELECT row_number() OVER (ORDER BY count(*) DESC, artist)::INT AS rank_no,
    artist, count(*) AS track_count
FROM (SELECT unnest(regexp_split_to_array(artists, ', |;')) AS artist FROM bronze)
WHERE artist <> '' GROUP BY artist QUALIFY rank_no <= 10
"""

_GENRE_WORDS = r"""
words AS (
    SELECT regexp_replace(
        unnest(regexp_extract_all(lower(track_genre), '[\pL\pN_][\pL\pN_'']*')), '''s$', ''
    ) AS word
    FROM silver
)"""

GENRE_WORD_FREQUENCY = rf"""
WITH {SILVER}, {_GENRE_WORDS}
SELECT row_number() OVER (ORDER BY count(*) DESC, word)::INT AS rank_no,
    word, count(*) AS word_count, word_count / max(word_count) OVER () AS weight
FROM words
WHERE word NOT SIMILAR TO '\pN+'
    AND word NOT IN ('a', 'an', 'and', 'for', 'in', 'of', 'on', 'the', 'to', 'with')
GROUP BY word QUALIFY rank_no <= 200
"""
