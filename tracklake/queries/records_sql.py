"""What the queries of `records` compute, in DuckDB's SQL."""

from pyspark.sql.types import StructType

from tracklake.queries.inputs_sql import CLEANED_COLUMNS
from tracklake.schemas import RAW_TRACKS, SILVER_TRACKS

_IS_NUMBER = "{kind} IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND NOT isnan(try_cast({text} AS DOUBLE))"
_IS_INTEGER = _IS_NUMBER + " AND try_cast({text} AS DOUBLE) % 1 = 0"

# For each column type: when a JSON field has it, and its name in DuckDB.
_JSON_TYPES = {
    "string": ("{kind} = 'VARCHAR'", "VARCHAR"),
    "timestamp_ntz": ("{kind} = 'VARCHAR'", "TIMESTAMP"),
    "boolean": ("{kind} = 'BOOLEAN'", "BOOLEAN"),
    "int": (_IS_INTEGER, "INT"),
    "bigint": (_IS_INTEGER, "BIGINT"),
    "double": (_IS_NUMBER, "DOUBLE"),
    "array<string>": ("{kind} = 'ARRAY'", "VARCHAR[]"),
}


def _typed_fields(schema: StructType) -> str:
    columns = []
    for field in schema:
        path = "'/Unnamed: 0'" if field.name == "row_no" else f"'/{field.name}'"
        condition, sql_type = _JSON_TYPES[field.dataType.simpleString()]
        fits = condition.format(
            kind=f"json_type(doc, {path})", text=f"(doc ->> {path})"
        )
        value = f"try_cast(json_extract(doc, {path}) AS {sql_type})"
        columns.append(
            f"if({fits}, {f'doc ->> {path}' if sql_type == 'VARCHAR' else value}, NULL)"
            f" AS {field.name}"
        )
    return ", ".join(columns)


_IS_BRONZE = """
    record_key ^@ 'music:' AND NOT record_key ^@ 'music:clean:'
    AND NOT record_key ^@ 'music:gold:'"""

_DOCUMENTS = r"""
documents AS (
    SELECT record_key, json_valid(record_value) AND record_value SIMILAR TO '(?s)\s*\{.*' AS valid,
        if(valid, record_value, NULL)::JSON AS doc
    FROM store_records WHERE record_value <> ''
)"""

KEYED_PREFIX_SCAN = f"""
WITH {_DOCUMENTS}
SELECT record_key, valid, {_typed_fields(RAW_TRACKS)} FROM documents WHERE {_IS_BRONZE}
"""

KEYED_PATTERN_SCAN = f"""
WITH {_DOCUMENTS}
SELECT record_key, {_typed_fields(SILVER_TRACKS)}
FROM documents WHERE valid AND record_key GLOB 'music:clean:*'
"""

SILVER_REFRESH = f"""
SELECT {CLEANED_COLUMNS} FROM (
    SELECT * EXCLUDE (record_key, valid) FROM ({KEYED_PREFIX_SCAN}) WHERE track_id IS NOT NULL
    QUALIFY record_key = min(record_key) OVER (PARTITION BY track_id)
)
"""

STORE_LAYER_COUNTS = """
WITH classified AS (
    SELECT *, CASE
        WHEN suffix(record_key, 'predictor.pkl') OR suffix(record_key, 'clusters.pkl') THEN 'model'
        WHEN record_key ^@ 'music:clean:' THEN 'silver'
        WHEN record_key ^@ 'music:gold:' THEN 'gold'
        WHEN record_key ^@ 'music:' THEN 'bronze'
        ELSE 'other' END AS own_layer
    FROM store_records
)
SELECT layer, count(record_key) AS key_count,
    count(record_key) FILTER (coalesce(record_value, '') = '') AS empty_count
FROM unnest(['bronze', 'silver', 'gold', 'model', 'other', 'total']) AS layers(layer)
LEFT JOIN classified ON layer IN (own_layer, 'total')
GROUP BY layer
"""

RECORD_COUNT = f"""
SELECT 'music:' AS prefix, count(*) AS key_count FROM store_records WHERE {_IS_BRONZE}
"""

SAMPLE_RECORDS = f"""
SELECT row_number() OVER (ORDER BY record_key)::INT AS rank_no, record_key, record_value
FROM store_records WHERE {_IS_BRONZE} QUALIFY rank_no <= 5
"""
