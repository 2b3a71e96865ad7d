"""Parse and validate the lines of incoming CSV files.

Each `line` is validated independently, so a malformed line never affects adjacent ones. `file_name`
and `line_no` are needed only after validation. The first line of each file is its header.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    expr,
    get,
    lit,
    posexplode,
    when,
)
from pyspark.sql.types import StructType

from tracklake.functions.csv_fields import (
    inferred_type_sql,
    is_null_marker_sql,
    marker_to_null_sql,
    split_fields,
    try_cast_sql,
    unescape_quotes_sql,
)
from tracklake.functions.sql_text import identifier
from tracklake.schemas import RAW_TRACKS

# Rejection reasons, in the order they are checked.
EMPTY_LINE = "empty_line"
BAD_SHAPE = "bad_shape"
BAD_TYPE = "bad_type"
MISSING_ID = "missing_id"

_IS_DATA_LINE = "line_no > 1"


def parse_lines(lines: DataFrame, schema: StructType = RAW_TRACKS) -> DataFrame:
    """Parse each line into typed columns and add a rejection `reason` (null if valid).

    The raw text is kept only for rejected lines.
    """
    columns = [identifier(name) for name in schema.names]
    cast_exprs = (
        f"{_value_sql(f'get(_fields, {index})', field.dataType.simpleString())} AS {column}"
        for index, (column, field) in enumerate(zip(columns, schema))
    )
    # The lambda also makes Spark generate this projection as several short methods. A single
    # fused method is too large for the JVM to JIT-compile and is twice as slow.
    marker_count = (
        f"array_size(filter(_fields, text -> {is_null_marker_sql('text')})) AS _markers"
    )
    split_df = lines.withColumn("_fields", split_fields(col("line")))
    typed_df = split_df.selectExpr("*", marker_count, *cast_exprs)
    has_cast_error = (
        " + ".join(f"int({column} IS NULL)" for column in columns) + " > _markers"
    )
    reason = (
        when(col("line") == "", EMPTY_LINE)
        .when(~array_size("_fields").eqNullSafe(len(schema)), BAD_SHAPE)
        .when(expr(has_cast_error), BAD_TYPE)
        .when(col("track_id").isNull(), MISSING_ID)
    )
    return typed_df.withColumn("reason", reason).selectExpr(
        *lines.drop("line").columns,
        *columns,
        "reason",
        "if(reason IS NULL, NULL, line) AS line",
    )


def _value_sql(raw_expr: str, data_type: str) -> str:
    """Build SQL to parse a field. Only strings need a null marker check; casts yield null."""
    if data_type == "string":
        return unescape_quotes_sql(marker_to_null_sql(raw_expr))
    return try_cast_sql(raw_expr, data_type)


def typed_rows(parsed_df: DataFrame) -> DataFrame:
    """Return successfully parsed data rows with source metadata. `track_id` may be null."""
    is_well_formed = col("reason").isNull() | (col("reason") == MISSING_ID)
    return parsed_df.where(_IS_DATA_LINE).where(is_well_formed).drop("reason", "line")


def valid_rows(parsed_df: DataFrame) -> DataFrame:
    """Return successfully parsed data rows that have a `track_id`, with source metadata."""
    return typed_rows(parsed_df).dropna(subset="track_id")


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return rejected data lines with their source metadata, rejection reason and raw text."""
    rejected_df = parsed_df.where(_IS_DATA_LINE).where(col("reason").isNotNull())
    return rejected_df.select("file_name", "line_no", "reason", "line")


def delivery_summary(parsed_df: DataFrame) -> DataFrame:
    """Count each file's data lines, in total and by validation result."""
    is_data = expr(_IS_DATA_LINE)
    reason = col("reason")
    return parsed_df.groupBy("file_name").agg(
        count_if(is_data).alias("data_lines"),
        count_if(is_data & (reason == EMPTY_LINE)).alias("empty_lines"),
        count_if(is_data & (reason == BAD_SHAPE)).alias("bad_shape"),
        count_if(is_data & (reason == BAD_TYPE)).alias("bad_type"),
        count_if(is_data & (reason == MISSING_ID)).alias("missing_id"),
        count_if(is_data & reason.isNull()).alias("usable_lines"),
    )


def infer_types(lines: DataFrame, schema: StructType = RAW_TRACKS) -> DataFrame:
    """Infer the narrowest type per file and column to detect schema drift.

    Only data lines with the expected field count are used. Columns are matched by position.
    """
    fields_df = (
        lines.where(_IS_DATA_LINE)
        .select("file_name", split_fields(col("line")).alias("fields"))
        .select(
            "file_name",
            posexplode(when(array_size("fields") == len(schema), col("fields"))),
        )
        .selectExpr("file_name", "pos", f"{marker_to_null_sql('col')} AS text")
    )
    column_stats = fields_df.groupBy("file_name", "pos").agg(
        get(lit(schema.names), "pos").alias("column_name"),
        expr(inferred_type_sql("text")).alias("inferred_type"),
        count("text").alias("value_count"),
        count_if(col("text").isNull()).alias("null_count"),
    )
    return column_stats.drop("pos")
