"""Versioned Parquet tables with atomic overwrites and appends.

Each write goes to a new numbered folder and becomes visible only once its commit marker exists:

    silver/tracks/00000001-snapshot/   the full table
    silver/tracks/00000002-increment/  rows appended after the snapshot
    silver/tracks/00000003-snapshot/   no commit marker: an incomplete write, ignored by readers

A failed job therefore leaves the previous version readable, and a job may read the table it
overwrites. Nothing is deleted; `superseded` lists what a retention policy can remove. Concurrent
writes to a table are not supported.
"""

import json
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, lit, row_number, struct
from pyspark.sql.types import StructType

from tracklake.errors import NotStored
from tracklake.frames import get_existing_columns
from tracklake.functions.sql_text import identifier
from tracklake.operators.dedupe import keep_last
from tracklake.sources import files

SNAPSHOT = "snapshot"
INCREMENT = "increment"
WITHDRAWN = "withdrawn"

# Tombstone column: in a keyed table, a row with this flag set deletes its key.
DELETED = "_deleted"

# Maximum number of keys to push down to the Parquet scan. Larger key sets use only a join.
MAX_PUSHDOWN_KEYS = 1000

_COMMIT_MARKER = "_FINISHED"
_SCHEMA_FILE = "_schema.json"
_STAMP = "_stamp"
_VERSION_NAME = re.compile(rf"(\d+)-({SNAPSHOT}|{INCREMENT}|{WITHDRAWN})")


class Version(NamedTuple):
    """Metadata for a numbered version folder."""

    number: int
    kind: str
    path: str


class VersionedFolder:
    """Versioned storage for any output Spark writes as a folder: a table, an export or a model."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @contextmanager
    def new_version(self, kind: str = SNAPSHOT) -> Iterator[str]:
        """Yield the path of a new version, and commit it if the block exits without an error."""
        version_number = 1 + max(
            (version.number for version in self._started()), default=0
        )
        path = f"{self.path}/{version_number:08d}-{kind}"
        yield path
        files.write_text(self.spark, f"{path}/{_COMMIT_MARKER}", "")

    def exists(self) -> bool:
        """Return whether there is a committed version to read."""
        return bool(self._live())

    def current(self) -> list[Version]:
        """Return the latest snapshot and the increments after it, oldest first."""
        active_versions = self._live()
        if not active_versions:
            raise NotStored(f"nothing is stored at {self.path}")
        return active_versions

    def latest(self) -> Version:
        """Return the latest committed version."""
        return self.current()[-1]

    def location(self) -> str:
        """Return the path of the latest committed version."""
        return self.latest().path

    def withdraw(self) -> None:
        """Soft-delete the contents to prevent stale reads."""
        if self.exists():
            with self.new_version(WITHDRAWN) as path:
                files.make_folder(self.spark, path)

    def superseded(self) -> list[str]:
        """Return the paths of versions older than any that a new reader needs."""
        retained_versions = self._since_last_replacement()
        min_version = retained_versions[0].number if retained_versions else 0
        return [
            version.path for version in self._started() if version.number < min_version
        ]

    def _started(self) -> list[Version]:
        matches = map(_VERSION_NAME.fullmatch, files.list_names(self.spark, self.path))
        return sorted(
            Version(int(m[1]), m[2], f"{self.path}/{m[0]}") for m in matches if m
        )

    def _since_last_replacement(self) -> list[Version]:
        committed_versions = []
        for version in reversed(self._started()):
            if files.exists(self.spark, f"{version.path}/{_COMMIT_MARKER}"):
                committed_versions.append(version)
                if version.kind != INCREMENT:
                    break
        return committed_versions[::-1]

    def _live(self) -> list[Version]:
        return [
            version
            for version in self._since_last_replacement()
            if version.kind != WITHDRAWN
        ]


class Table(VersionedFolder):
    """A versioned table that supports full overwrites and appends.

    The optional `lookup` column is written with Parquet Bloom filters to speed up `filter_by_keys`.
    """

    def __init__(self, spark: SparkSession, path: str, lookup: str | None = None):
        super().__init__(spark, path)
        self._lookup = lookup

    def replace(self, df: DataFrame, stamp: int | None = None) -> DataFrame:
        """Overwrite the table with `df` and return the written rows, read back from storage."""
        return self._write(df, SNAPSHOT, stamp)

    def append(self, df: DataFrame, stamp: int | None = None) -> DataFrame:
        """Append `df` to the table and return the written rows, read back from storage."""
        return self._write(df, INCREMENT, stamp)

    def read(self) -> DataFrame:
        """Read the current table state. Later writes do not affect the returned DataFrame."""
        return self._scan(self.current())

    def stamp(self) -> int | None:
        """Return the `stamp` value recorded with the latest write, if any."""
        path = f"{self.latest().path}/{_STAMP}" if self.exists() else None
        if path is None or not files.exists(self.spark, path):
            return None
        return int(files.read_text(self.spark, path))

    def added_since(self, version_number: int | None) -> DataFrame | None:
        """Return the rows appended after `version_number`.

        Return None if no version is given or the table has been overwritten since.
        """
        versions = self.current()
        if version_number is None or versions[0].number > version_number:
            return None
        newer_versions = [
            version for version in versions if version.number > version_number
        ]
        return (
            self._scan(newer_versions)
            if newer_versions
            else self._scan(versions).limit(0)
        )

    def compact(self) -> DataFrame:
        """Compact the table into a single snapshot and return the stored rows."""
        return self.replace(self.read(), self.stamp())

    def has_rows(self) -> bool:
        """Return whether the table exists and is not empty."""
        return self.exists() and not self.read().isEmpty()

    def unseen(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows of `df` whose key is not yet in the table.

        Only the key range of `df` is scanned, so when keys increase over time, Parquet min/max
        statistics let Spark skip nearly all of the table.
        """
        if not self.exists():
            return df
        min_key, max_key = df.agg(F.min(key), F.max(key)).first()
        existing_df = (
            self.read().select(key).where(col(key).between(lit(min_key), lit(max_key)))
        )
        return df.join(existing_df, key, "left_anti")

    def _write(self, df: DataFrame, kind: str, stamp: int | None) -> DataFrame:
        options = _bloom_filter_options(self._lookup) if self._lookup else {}
        with self.new_version(kind) as path:
            df.write.options(**options).parquet(path)
            files.write_text(
                self.spark, f"{path}/{_SCHEMA_FILE}", df.schema.toNullable().json()
            )
            if stamp is not None:
                files.write_text(self.spark, f"{path}/{_STAMP}", str(stamp))
        return self.spark.read.schema(df.schema).parquet(path)

    def _scan(self, versions: Sequence[Version]) -> DataFrame:
        """Read `versions` with a merged schema, built without opening any data files."""
        fields_by_name = {}
        for version in versions:
            schema_json = files.read_text(self.spark, f"{version.path}/{_SCHEMA_FILE}")
            for field in StructType.fromJson(json.loads(schema_json)):
                fields_by_name.setdefault(field.name, field)
        reader = self.spark.read.schema(StructType(list(fields_by_name.values())))
        return reader.parquet(*(version.path for version in versions))


class KeyedTable(Table):
    """A merge-on-read table that supports upserts and exposes one row per key.

    The current row for a key is the latest by the `order` columns; a row without those columns is
    older than any row with them. Upserts are therefore idempotent and can be applied in any order.
    Without `order`, rows with the same key must be identical. With `hide_order`, the order columns
    are dropped on read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        order: Sequence[str] = (),
        hide_order: bool = False,
    ):
        super().__init__(spark, path, lookup=key[0])
        self.key = list(key)
        self.order = list(order)
        self._hidden = self.order if hide_order else []

    def upsert(self, df: DataFrame) -> DataFrame:
        """Upsert and return the latest row for each key in `df`. Keys must be non-null."""
        return self.append(self._newest(df))

    def read(self, with_order: bool = False) -> DataFrame:
        """Return the current row for each key.

        The snapshot is scanned once, and is not shuffled if the increments are small enough to
        broadcast. Its key and order columns are rescanned only if its rows could be the newer ones.
        """
        base_version, *increments = self.current()
        df = self._scan([base_version])
        if increments:
            df = self._merge(df, self._scan(increments))
        if DELETED in df.columns:
            df = df.where(~col(DELETED).eqNullSafe(True)).drop(DELETED)
        return df if with_order else df.drop(*self._hidden)

    def compact(self) -> DataFrame:
        """Compact into one snapshot, keeping order columns so stale upserts cannot override it."""
        return self.replace(self.read(with_order=True), self.stamp())

    def changes_since(self, version_number: int | None) -> DataFrame | None:
        """Return the rows that became current or were superseded after `version_number`.

        The `is_current` column distinguishes the two. Return None if `added_since` returns None.
        """
        if (increments_df := self.added_since(version_number)) is None:
            return None
        previous_df = self._scan(
            [v for v in self.current() if v.number <= version_number]
        )
        # A key has at most one row per version, so the window partitions are small.
        history_df = _union_by_name(
            filter_by_keys(previous_df, increments_df.select(self.key)).withColumn(
                "_old", lit(True)
            ),
            increments_df.withColumn("_old", lit(False)),
        )
        order_cols = map(desc, [*get_existing_columns(history_df, self.order), "_old"])
        key_window = Window.partitionBy(self.key).orderBy(*order_cols)
        cumulative_window = key_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        status_flags = {
            "is_current": row_number().over(key_window) == 1,
            "_was_current": col("_old")
            & (count_if("_old").over(cumulative_window) == 1),
        }
        changed_df = history_df.withColumns(status_flags).where(
            "is_current != _was_current"
        )
        return changed_df.drop("_old", "_was_current")

    def _merge(self, base_df: DataFrame, increments_df: DataFrame) -> DataFrame:
        def build_sort_key(df: DataFrame) -> Column:
            columns = (
                df[name] if name in df.columns else lit(None) for name in self.order
            )
            return struct(
                *(column.alias(name) for column, name in zip(columns, self.order))
            )

        join_conditions = [base_df[name] == increments_df[name] for name in self.key]
        candidates_df = increments_df.withColumn("_old", lit(False))
        if base_order_cols := get_existing_columns(base_df, self.order):
            join_conditions.append(
                build_sort_key(increments_df) > build_sort_key(base_df)
            )
            matched_df = base_df.join(
                increments_df.select(self.key), self.key, "left_semi"
            )
            matched_df = matched_df.select(
                *self.key, *base_order_cols, lit(True).alias("_old")
            )
            candidates_df = _union_by_name(candidates_df, matched_df)
        order_cols = get_existing_columns(candidates_df, [*self.order, "_old"])
        latest_df = keep_last(candidates_df, self.key, order_cols)
        unchanged_df = base_df.join(increments_df, join_conditions, "left_anti")
        return _union_by_name(unchanged_df, latest_df.where("NOT _old").drop("_old"))

    def _newest(self, df: DataFrame) -> DataFrame:
        return keep_last(df, self.key, get_existing_columns(df, self.order) or self.key)


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join `df` to `keys_df` on all columns of `keys_df`. Both should be materialized.

    Small key sets are pushed down to the scan, which skips row groups using Bloom filters and
    min/max statistics. This avoids a full table scan for a small batch.
    """
    key_col = identifier(keys_df.columns[0])
    data_type = keys_df.dtypes[0][1]
    hex_keys = (
        keys_df.selectExpr(f"hex(string({key_col}))")
        .dropna()
        .take(MAX_PUSHDOWN_KEYS + 1)
    )
    if len(hex_keys) <= MAX_PUSHDOWN_KEYS:
        # Hex encoding makes any key safe to inline in SQL, which builds much faster than `isin`.
        literals = ", ".join(
            f"CAST(string(X'{key}') AS {data_type})" for (key,) in hex_keys
        )
        df = df.where(f"{key_col} IN ({literals or 'NULL'})")
    return df.join(keys_df, keys_df.columns, "left_semi").select(df.columns)


def _bloom_filter_options(column: str) -> dict[str, object]:
    """Return Parquet write options for adaptive Bloom filters on `column`.

    Filters range from 32 KB to 4 MB, sized so that lookups of many keys can still skip row groups.
    """
    return {
        f"parquet.bloom.filter.enabled#{column}": True,
        f"parquet.bloom.filter.fpp#{column}": 0.0001,
        "parquet.bloom.filter.adaptive.enabled": True,
        f"parquet.bloom.filter.candidates.number#{column}": 8,
        "parquet.bloom.filter.max.bytes": 2**22,
    }


def _union_by_name(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    return left_df.unionByName(right_df, allowMissingColumns=True)
