"""Encode, decode and store rows as JSON key-value records (`record_key`, `record_value`)."""

import operator
import re
from collections.abc import Mapping
from functools import reduce
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat, explode, lit, when
from pyspark.sql.types import StructType

from tracklake.frames import aggregate_to_rows, create_small_df
from tracklake.functions.columns import is_non_empty
from tracklake.functions.json_fields import encode_object, parse_object, typed_field_sql
from tracklake.functions.sql_text import identifier
from tracklake.operators.clean import nan_to_null
from tracklake.schemas import STORE_RECORDS
from tracklake.sources.csv_records import UNNAMED_INDEX
from tracklake.sources.lake import Lake

# Key prefixes and suffixes that identify a record's layer.
BRONZE_PREFIX = "music:"
SILVER_PREFIX = "music:clean:"
GOLD_PREFIX = "music:gold:"
MODEL_SUFFIXES = ("predictor.pkl", "clusters.pkl")

# Maps column names to JSON field names for records loaded from a CSV with an unnamed first column.
CSV_FIELD_NAMES = {"row_no": UNNAMED_INDEX}

_LAYERS = ("bronze", "silver", "gold", "model", "other")


def has_prefix(prefix: str) -> Column:
    """Return a predicate that matches record keys starting with `prefix`.

    The bronze prefix excludes silver and gold keys, even though they also start with it.
    """
    key = col("record_key")
    condition = key.startswith(prefix)
    if prefix == BRONZE_PREFIX:
        condition &= ~key.startswith(SILVER_PREFIX) & ~key.startswith(GOLD_PREFIX)
    return condition


def matches_pattern(pattern: str) -> Column:
    """Return a predicate that matches the full key against `pattern`. Only `*` is a wildcard."""
    escaped_pattern = re.sub(r"[\\%_]", r"\\\g<0>", pattern)
    return col("record_key").like(escaped_pattern.replace("*", "%"))


def encode_records(df: DataFrame, prefix: str, key: str) -> DataFrame:
    """Serialize each row as a strict JSON record, keyed by `prefix` plus the `key` column."""
    return nan_to_null(df).select(
        concat(lit(prefix), col(key).cast("string")).alias("record_key"),
        encode_object(df.schema).alias("record_value"),
    )


def decode_records(
    records_df: DataFrame,
    schema: StructType,
    field_names: Mapping[str, str] = CSV_FIELD_NAMES,
) -> DataFrame:
    """Parse non-empty records into `record_key`, `valid` and the columns of `schema`.

    A value is valid if it is exactly one JSON object; otherwise all its columns are null. Missing
    and wrongly typed fields are null, and unknown fields are ignored. `field_names` maps a column
    to its JSON field where the names differ.
    """
    field_types = {
        field_names.get(field.name, field.name): field.dataType for field in schema
    }
    # Explode a single-element array so that downstream filters do not each re-parse the JSON.
    parsed = explode(array(parse_object(col("record_value"), field_types)))
    return (
        records_df.where(is_non_empty(col("record_value")))
        .select("record_key", parsed.alias("fields"))
        .selectExpr(
            "record_key",
            "fields IS NOT NULL AS valid",
            *(
                f"{typed_field_sql(f'fields.{identifier(name)}', field.dataType)}"
                f" AS {identifier(field.name)}"
                for name, field in zip(field_types, schema)
            ),
        )
    )


def count_by_layer(records_df: DataFrame) -> DataFrame:
    """Count keys and empty values, per layer and in total."""
    key = col("record_key")
    is_model = reduce(operator.or_, (key.endswith(suffix) for suffix in MODEL_SUFFIXES))
    layer = (
        when(is_model, "model")
        .when(has_prefix(SILVER_PREFIX), "silver")
        .when(has_prefix(GOLD_PREFIX), "gold")
        .when(has_prefix(BRONZE_PREFIX), "bronze")
        .otherwise("other")
    )
    classified_df = records_df.select(
        layer.alias("layer"), (~is_non_empty(col("record_value"))).alias("is_empty")
    )
    predicates = {name: f"layer = '{name}'" for name in _LAYERS} | {"total": "true"}
    row_exprs = (
        f"'{name}' AS layer, count_if({predicate}) AS key_count,"
        f" count_if({predicate} AND is_empty) AS empty_count"
        for name, predicate in predicates.items()
    )
    return aggregate_to_rows(classified_df, row_exprs)


class RecordStore:
    """Records staged in a lake for bulk loading into a key-value store.

    Each prefix has its own table, so it can be overwritten or read independently.
    """

    _LAYER = "records"

    def __init__(self, lake: Lake):
        self._lake = lake

    def replace(self, prefix: str, df: DataFrame, key: str) -> DataFrame:
        """Overwrite the records under `prefix` with `df` and return the stored records."""
        table = self._lake.table(self._LAYER, quote(prefix, safe=""))
        return table.replace(encode_records(df, prefix, key))

    def read(self, prefix: str = "") -> DataFrame:
        """Read the records under `prefix`, or all records by default."""
        matching_dfs = (
            self._lake.table(self._LAYER, name).read()
            for name in self._lake.stored_names(self._LAYER)
            if unquote(name).startswith(prefix) or prefix.startswith(unquote(name))
        )
        empty_df = create_small_df(self._lake.spark, [], STORE_RECORDS.toDDL())
        return reduce(DataFrame.union, matching_dfs, empty_df).where(has_prefix(prefix))
