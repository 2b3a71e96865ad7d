"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names.

A result written there outlives any executor, has no lineage to recompute, and gives the optimiser
a true size to choose a join by.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tracklake.sources.files import ManagedFolder, qualify_path

# Large enough to keep a bucket's ids dictionary-encoded, so repeated ids are stored only once.
_BUCKET_WRITE_OPTIONS = {
    "parquet.page.size": 2**22,
    "parquet.dictionary.page.size": 2**24,
}

_folders_in_scope: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scratch", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the root folder for intermediate results. It must be set except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tracklake-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder that is deleted when the enclosing `scratch_scope` or application exits."""
    folder = ManagedFolder(
        spark, f"{get_scratch_root(spark)}/tracklake-{uuid.uuid4().hex}"
    )
    scoped_folders = _folders_in_scope.get()
    if scoped_folders is not None:
        scoped_folders.append(folder)
    return folder.path


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a scratch folder as Parquet and read it back, so it is computed only once."""
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_in_buckets(df: DataFrame, num_buckets: int, key: str) -> DataFrame:
    """Materialize `df` bucketed by `key`, so that grouping by it later needs no shuffle.

    `df` should be partitioned by `key`, as each task writes one file per bucket it holds. Bucketing
    requires a catalog table. The table is external, so dropping it leaves the files in place.
    """
    spark = df.sparkSession
    table_name = f"tracklake_{uuid.uuid4().hex}"
    writer = (
        df.write.format("parquet")
        .options(**_BUCKET_WRITE_OPTIONS)
        .bucketBy(num_buckets, key)
    )
    writer.saveAsTable(
        table_name, path=qualify_path(spark, f"{create_scratch_folder(spark)}/rows")
    )
    try:
        # A union ignores bucketing while the columns are still qualified by the table name.
        return spark.table(table_name).toDF(*df.columns)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created within this context on exit.

    Jobs and micro-batches run in a scope so that a long-running application does not accumulate
    intermediate results. DataFrames materialized in the scope must not be used after it exits.
    """
    folders: list[ManagedFolder] = []
    token = _folders_in_scope.set(folders)
    try:
        yield
    finally:
        _folders_in_scope.reset(token)
        for folder in folders:
            folder.remove()
