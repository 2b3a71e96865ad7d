"""Strict encoding and decoding of rows as JSON objects."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    expr,
    from_json,
    get,
    lit,
    regexp_replace,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

from tracklake.functions.sql_text import identifier, string

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Captures everything up to the next NaN outside a string literal.
_BARE_NAN_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"N]++)*+)NaN'

_SENTINEL_FIELD = "_seal"


def encode_object(schema: StructType) -> Column:
    """Serialize a row as a JSON object with explicit nulls and ISO timestamps."""
    fields = []
    for field in schema:
        value_sql = identifier(field.name)
        if isinstance(field.dataType, TimestampNTZType):
            value_sql = f"replace(string({value_sql}), ' ', 'T')"
        fields.append(f"{string(field.name)}, {value_sql}")
    return to_json(
        expr(f"named_struct({', '.join(fields)})"), {"ignoreNullFields": "false"}
    )


def parse_object(text: Column, fields: Mapping[str, DataType]) -> Column:
    """Parse JSON into a struct for `typed_field_sql`. Return null unless it is a single object.

    An unquoted NaN, which Python writes for a missing value, is read as null.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the
    text is wrapped in an array and followed by a sentinel object containing the text's hash. The
    input is accepted only if that sentinel is parsed as the second element.
    """
    without_nan = when(
        text.contains("NaN"), regexp_replace(text, _BARE_NAN_PATTERN, "$1null")
    ).otherwise(text)
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(
        lit("["), without_nan, lit(f',{{"{_SENTINEL_FIELD}":'), sentinel, lit("}]")
    )
    schema = StructType(
        [
            StructField(name, _get_parse_type(target_type))
            for name, target_type in fields.items()
        ]
    )
    parsed = from_json(
        wrapped, ArrayType(schema.add(_SENTINEL_FIELD, "string")), _STRICT_JSON_OPTIONS
    )
    valid = F.filter(
        array(parsed), lambda elements: get(elements, 1)[_SENTINEL_FIELD] == sentinel
    )
    return get(get(valid, 0), 0)


def _get_parse_type(target_type: DataType) -> DataType:
    """Use double or boolean where Spark parses strictly, else variant to keep the JSON type."""
    if isinstance(target_type, (DoubleType, IntegerType)):
        return DoubleType()
    return target_type if isinstance(target_type, BooleanType) else VariantType()


def typed_field_sql(field: str, target_type: DataType) -> str:
    """Build SQL that casts a parsed field to `target_type`, yielding null on a JSON type mismatch.

    There is no coercion between strings, numbers and booleans, but 62.0 is read as the integer 62.
    """
    cast_sql = f"try_cast({field} AS {target_type.simpleString()})"
    if isinstance(target_type, IntegerType):
        type_check = f"{field} % 1 = 0"
    elif isinstance(target_type, IntegralType):
        type_check = f"try_cast(to_json({field}) AS double) % 1 = 0"
    elif isinstance(target_type, (StringType, DateType, TimestampNTZType)):
        type_check = f"schema_of_variant({field}) = 'STRING'"
    elif isinstance(target_type, ArrayType) and isinstance(
        target_type.elementType, StringType
    ):
        type_check = f"schema_of_variant({field}) IN ('ARRAY<STRING>', 'ARRAY<VOID>')"
    else:
        return cast_sql
    return f"if({type_check}, {cast_sql}, NULL)"
