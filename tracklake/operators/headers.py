"""Map CSV records to a declared schema by header name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_except,
    array_position,
    array_size,
    arrays_zip,
    col,
    get,
    lit,
    transform,
    when,
)
from pyspark.sql.types import IntegralType, StructField, StructType

from tracklake.functions.csv_fields import try_cast_sql
from tracklake.functions.sql_text import identifier
from tracklake.operators.deliveries import BAD_TYPE, MISSING_ID
from tracklake.schemas import RAW_TRACKS
from tracklake.sources.records import CSV_FIELD_NAMES


def match_by_header(records: DataFrame, schema: StructType = RAW_TRACKS) -> DataFrame:
    """Cast `CsvFolder` records to the schema and add a rejection `reason` (null if valid).

    Header names must match exactly, in any order. Missing columns are null, and non-null values of
    unexpected columns go in `extra_fields`. Rejected records also keep their raw `fields`.
    """
    expected = _header_names(schema)
    matched = transform(
        lit(expected), lambda name: get("fields", array_position("columns", name) - 1)
    )
    pairs = arrays_zip("columns", "fields").cast(
        "array<struct<name: string, value: string>>"
    )
    extra = F.filter(
        pairs, lambda pair: ~pair["name"].isin(expected) & pair["value"].isNotNull()
    )
    typed_df = records.withColumns(
        {"_matched": matched, "extra_fields": extra}
    ).selectExpr(
        "*",
        *(
            _value_sql(f"_matched[{index}]", field)
            for index, field in enumerate(schema)
        ),
    )
    non_null_count = " + ".join(
        f"int({identifier(name)} IS NOT NULL)" for name in schema.names
    )
    has_cast_error = F.expr(non_null_count) < array_size(array_compact("_matched"))
    reason = when(has_cast_error, BAD_TYPE).when(col("track_id").isNull(), MISSING_ID)
    return typed_df.withColumn("reason", reason).selectExpr(
        "file_name",
        "record_no",
        *map(identifier, schema.names),
        "extra_fields",
        "reason",
        "if(reason IS NULL, NULL, fields) AS fields",
    )


def layout_report(files: DataFrame, schema: StructType = RAW_TRACKS) -> DataFrame:
    """Report each `CsvFolder` file's rejection reason, or its missing and extra columns."""
    expected = lit(_header_names(schema))
    actual = when(col("rejection").isNull(), col("columns"))
    return files.select(
        "file_name",
        "rejection",
        "record_count",
        array_except(expected, actual).alias("absent_columns"),
        array_except(actual, expected).alias("extra_columns"),
    )


def _header_names(schema: StructType) -> list[str]:
    return [CSV_FIELD_NAMES.get(name, name) for name in schema.names]


def _value_sql(expr: str, field: StructField) -> str:
    """Build SQL to cast a field, stripping the `.0` left by tools that store nullable ints as floats."""
    if isinstance(field.dataType, IntegralType):
        expr = f"if(endswith({expr}, '.0'), left({expr}, length({expr}) - 2), {expr})"
    return f"{try_cast_sql(expr, field.dataType.simpleString())} AS {identifier(field.name)}"
