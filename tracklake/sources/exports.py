"""CSV and JSON exports for external tools, written so that values round-trip."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, to_json
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from tracklake.functions.sql_text import identifier
from tracklake.operators.clean import nan_to_null
from tracklake.sources import files
from tracklake.sources.tables import VersionedFolder

# Multiline CSV files are not splittable, so keep each one small enough for a single task.
ROWS_PER_CSV_FILE = 1_000_000

# RFC 4180 quoting, preserving whitespace and backslashes.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_NESTED_TYPES = (ArrayType, MapType, StructType)
_EXPORT_MARKER = "_EXPORT"


class FixedPathFolder:
    """An export folder with a stable path, for tools that are not version-aware.

    A new export is staged in `<path>.versions` and renamed into place. The previous one is archived
    there until a retention policy removes it. A folder that is not an export is never modified.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    @contextmanager
    def new_version(self) -> Iterator[str]:
        """Yield a staging path and publish it if the block exits without an error."""
        if files.exists(self.spark, self.path) and not self.exists():
            raise FileExistsError(f"{self.path} exists, and is not an earlier export")
        staging_path = self._aside()
        yield staging_path
        files.write_text(self.spark, f"{staging_path}/{_EXPORT_MARKER}", "")
        self.withdraw()
        files.rename(self.spark, staging_path, self.path)

    def exists(self) -> bool:
        """Return whether a completed export exists at the path."""
        return files.exists(self.spark, f"{self.path}/{_EXPORT_MARKER}")

    def location(self) -> str:
        """Return the export path."""
        return self.path

    def withdraw(self) -> None:
        """Archive the export so that readers do not treat it as current."""
        if self.exists():
            files.make_folder(self.spark, f"{self.path}.versions")
            files.rename(self.spark, self.path, self._aside())

    def _aside(self) -> str:
        return f"{self.path}.versions/{uuid.uuid4().hex}"


ExportFolder = VersionedFolder | FixedPathFolder


def export_csv(rows: DataFrame, folder: ExportFolder) -> str:
    """Replace an export with `rows` as CSV files with a header, and return its path.

    Nested columns are serialized as JSON. Nulls and empty strings both become empty fields.
    """
    json_columns = {
        field.name: to_json(identifier(field.name), {"ignoreNullFields": "false"})
        for field in rows.schema
        if isinstance(field.dataType, _NESTED_TYPES)
    }
    writer = rows.withColumns(json_columns).write.options(
        **_CSV_DIALECT,
        emptyValue="",
        timestampNTZFormat=_TIMESTAMP_FORMAT,
        maxRecordsPerFile=ROWS_PER_CSV_FILE,
    )
    with folder.new_version() as path:
        writer.csv(path)
    return folder.location()


def read_csv_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of `export_csv`, given the schema of the exported rows."""
    nested_types = {
        f.name: f.dataType for f in schema if isinstance(f.dataType, _NESTED_TYPES)
    }
    flat_schema = StructType(
        [
            StructField(f.name, StringType() if f.name in nested_types else f.dataType)
            for f in schema
        ]
    )
    reader = spark.read.options(
        **_CSV_DIALECT, multiLine=True, lineSep="\n", mode="FAILFAST"
    )
    return reader.csv(path, flat_schema).withColumns(
        {
            name: from_json(identifier(name), data_type)
            for name, data_type in nested_types.items()
        }
    )


def export_json(rows: DataFrame, folder: ExportFolder) -> str:
    """Replace an export with `rows` as JSON Lines, and return its path."""
    with folder.new_version() as path:
        nan_to_null(rows).write.options(
            ignoreNullFields=False, timestampNTZFormat=_TIMESTAMP_FORMAT
        ).json(path)
    return folder.location()


def read_json_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of `export_json`, given the schema of the exported rows."""
    return spark.read.json(path, schema, mode="FAILFAST")
