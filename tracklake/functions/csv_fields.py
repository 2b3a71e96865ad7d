"""Strict parsing and casting of CSV fields.

Spark's CSV reader tolerates stray quotes, pads short lines and trims numbers. Deliveries must be
validated line by line, so these expressions accept only what RFC 4180 and the declared types allow.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract_all, split, when

from tracklake.functions.sql_text import string

# Field values treated as null, whether or not they are quoted.
NULL_MARKERS = ("", "NA", "N/A", "n/a", "NaN", "nan", "None", "NULL", "null")

_INTEGER_PATTERN = r"\A[+-]?\d++\z"
_TYPE_PATTERNS = {
    "boolean": r"\A(?i:true|false)\z",
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": r"\A[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z",
}

# Possessive quantifiers keep matching linear-time and avoid stack overflows on very long lines.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_FIELD_CONTENT_PATTERN = r'"?+((?<=")(?:[^"]++|"")*+|[^",]*+)"?+,'


def split_fields(line: Column) -> Column:
    """Split a line into fields and strip their outer quotes. Return null for malformed quoting.

    Embedded quotes remain escaped (doubled); only string fields need `unescape_quotes_sql`.
    """
    is_well_formed = line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")
    fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_CONTENT_PATTERN))
    return when(~line.contains('"'), split(line, ",")).when(is_well_formed, fields)


def unescape_quotes_sql(field: str) -> str:
    """Build SQL that unescapes doubled quotes in a field from `split_fields`."""
    return f"""replace({field}, '""', '"')"""


def is_null_marker_sql(field: str, markers: tuple[str, ...] = NULL_MARKERS) -> str:
    """Build SQL that checks whether a field is a null marker."""
    return f"{field} IN ({', '.join(map(string, markers))})"


def marker_to_null_sql(field: str, markers: tuple[str, ...] = NULL_MARKERS) -> str:
    """Build SQL that replaces null markers with null and leaves other values unchanged."""
    return f"if({is_null_marker_sql(field, markers)}, NULL, {field})"


def try_cast_sql(field: str, data_type: str) -> str:
    """Build SQL that casts a field, yielding null if it is malformed or out of range."""
    if data_type == "string":
        return field
    cast_sql = f"try_cast({field} AS {data_type})"
    if data_type == "double":
        # Modulo infinity leaves finite values unchanged and turns an overflow into NaN.
        cast_sql = f"nanvl({cast_sql} % double('inf'), NULL)"
    if data_type in _TYPE_PATTERNS:
        return (
            f"if({field} RLIKE {string(_TYPE_PATTERNS[data_type])}, {cast_sql}, NULL)"
        )
    return cast_sql


def inferred_type_sql(field: str) -> str:
    """Build aggregate SQL that infers the narrowest type for non-null values (double if none)."""
    # Bitmask of the types a value can be cast to: 1 for bigint, 2 for double and 4 for boolean.
    when_clauses = " ".join(
        f"WHEN {try_cast_sql(field, data_type)} IS NOT NULL THEN {mask}"
        for data_type, mask in (("bigint", 1 | 2), ("double", 2), ("boolean", 4))
    )
    return (
        f"CASE coalesce(bit_and(CASE {when_clauses} WHEN {field} IS NOT NULL THEN 0 END), 2)"
        " WHEN 3 THEN 'bigint' WHEN 2 THEN 'double' WHEN 4 THEN 'boolean' ELSE 'string' END"
    )
