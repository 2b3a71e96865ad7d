"""DuckDB CTEs and SQL fragments shared by the other `*_sql` modules."""

from tracklake.schemas import AUDIO_FEATURES, RAW_TRACKS


def format_per_feature(template: str, separator: str = ", ") -> str:
    """Substitute each audio feature name for `{f}` in the template and join the results."""
    return separator.join(template.format(f=feature) for feature in AUDIO_FEATURES)


NAN_TO_NULL = format_per_feature("if(isnan({f}), NULL, {f}) AS {f}")

IS_COMPLETE = format_per_feature("{f} IS NOT NULL", " AND ")

CLEANED_COLUMNS = """
    * REPLACE (string_split(artists, ', ') AS artists), track_id AS id,
    duration_ms / 60000 AS duration_min, TIMESTAMP '2020-01-01' AS release_date,
    2020 AS release_year, track_name AS name"""

SILVER = f"""
bronze AS (
    SELECT * REPLACE ({NAN_TO_NULL}) FROM raw_tracks WHERE track_id IS NOT NULL
    QUALIFY row_no = max(row_no) OVER (PARTITION BY track_id)
),
silver AS (SELECT {CLEANED_COLUMNS} FROM bronze)"""

CREDITS = """
credits AS (
    FROM (SELECT unnest(artists) AS artist, generate_subscripts(artists, 1) AS place, * FROM silver)
    WHERE artist <> ''
)"""

SEGMENTS = """
segments(segment_no, popularity_segment, lowest, highest) AS (
    VALUES (1, 'Very Low', 1, 20), (2, 'Low', 21, 40), (3, 'Medium', 41, 60), (4, 'High', 61, 80),
        (5, 'Very High', 81, 100)
)"""

_DATE_PARSE_CASES = " ".join(
    f"WHEN release_date SIMILAR TO '{pattern}' THEN try_strptime(release_date, '{date_format}')"
    for pattern, date_format in (
        (r"\d{4}-\d\d?-\d\d?", "%Y-%m-%d"),
        (r"\d{4}-\d\d?", "%Y-%m"),
        (r"\d{4}", "%Y"),
        (r"\d\d?-\d\d?-\d{4}", "%d-%m-%Y"),
        (r"\d\d?/\d\d?/\d{4}", "%m/%d/%Y"),
    )
)

RELEASE_YEAR = rf"""
    coalesce(
        nullif(year(CASE {_DATE_PARSE_CASES} END), 0),
        if(release_date[:4] SIMILAR TO '\d\d\d\d' AND release_date[:4] BETWEEN '1900' AND '2027',
            try_cast(release_date[:4] AS INT), NULL)
    )::INT"""

DATED = f"""
silver AS (
    SELECT * REPLACE ({NAN_TO_NULL}), duration_ms / 60000 AS duration_min,
        {RELEASE_YEAR} AS release_year
    FROM dated_tracks WHERE id IS NOT NULL
    QUALIFY row_no = min(row_no) OVER (PARTITION BY id)
)"""

Z_SCORES = format_per_feature(
    "if(min({f}) OVER () = max({f}) OVER (), 0, ({f} - avg({f}) OVER ()) / stddev_pop({f}) OVER ())"
    " AS z_{f}"
)

SCALED = f"""{SILVER},
scaled AS MATERIALIZED (SELECT *, {Z_SCORES} FROM silver WHERE {IS_COMPLETE})"""

LATEST_UPDATES = f"""
newest AS (
    SELECT * REPLACE ({NAN_TO_NULL}) FROM track_updates WHERE track_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY fetched_at DESC, update_id DESC) = 1
)"""

UPDATED_SILVER = f"""{LATEST_UPDATES},
silver AS (
    SELECT {CLEANED_COLUMNS} FROM (
        FROM newest
        UNION ALL BY NAME FROM (WITH {SILVER} FROM bronze) ANTI JOIN newest USING (track_id)
    )
)"""

_CSV_FIELD = '("(?:[^"]|"")*"|[^",]*)'

TYPE_CHECKS = {
    "string": "true",
    "boolean": "lower({0}) IN ('true', 'false')",
    "int": r"({0} SIMILAR TO '[+-]?\d+' AND try_cast({0} AS INT) IS NOT NULL)",
    "bigint": r"({0} SIMILAR TO '[+-]?\d+' AND try_cast({0} AS BIGINT) IS NOT NULL)",
    "double": r"({0} SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'"
    " AND isfinite(try_cast({0} AS DOUBLE)) IS TRUE)",
}

_FIELD_SPECS = [
    (f"fields[{position}]", field.name, field.dataType.simpleString())
    for position, field in enumerate(RAW_TRACKS, start=1)
]
_ALL_TYPES_VALID = " AND ".join(
    f"({expr} IS NULL OR {TYPE_CHECKS[dtype].format(expr)})"
    for expr, _, dtype in _FIELD_SPECS
)
_TYPED_COLUMNS = ", ".join(
    f"try_cast({expr} AS {dtype}) AS {name}" for expr, name, dtype in _FIELD_SPECS
)

LANDING = f"""
data_lines AS (
    SELECT *, if((line || ',') SIMILAR TO '(?:{_CSV_FIELD},){{21}}', [
        if(text IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'None', 'NULL', 'null'), NULL, text)
        FOR text IN [
            if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line || ',', '{_CSV_FIELD},', 1)
        ]
    ], NULL) AS fields
    FROM landing_lines WHERE file_name LIKE '%.csv' AND line_no > 1
),
judged AS (SELECT *, fields IS NOT NULL AND {_ALL_TYPES_VALID} AS good FROM data_lines),
good_lines AS (SELECT file_name, line_no, {_TYPED_COLUMNS} FROM judged WHERE good),
loaded AS (
    FROM good_lines WHERE track_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY file_name DESC, line_no DESC) = 1
)"""
