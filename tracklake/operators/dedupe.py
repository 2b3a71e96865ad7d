"""Deduplicate rows by key using an explicit ordering.

Spark tables are unordered, so "first" and "last" always require ordering columns. Spark applies
the window group limit both before and after the shuffle, so even a hot key with a third of the
table's rows shuffles only one row per map task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, struct

from tracklake.functions.columns import stable_bucket

_POSITION = "_position"
_WINDOW_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_n_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str | Column], n: int
) -> DataFrame:
    """Return the first `n` rows for each key, ranked by `order_by`.

    Spark pushes down only small limits before the shuffle. Larger limits are first applied within
    salted groups to reduce skew.
    """

    def limit_per_group(rows: DataFrame, *partition_cols: str | Column) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return (
            rows.withColumn(_POSITION, row_number)
            .where(col(_POSITION) <= n)
            .drop(_POSITION)
        )

    spark = df.sparkSession
    if n > int(spark.conf.get(_WINDOW_GROUP_LIMIT_CONF)):
        salt = stable_bucket(struct(*df.columns), spark.sparkContext.defaultParallelism)
        df = limit_per_group(df, *key_cols, salt)
    return limit_per_group(df, *key_cols)


def keep_first(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the row with the lowest `order_by` values for each key."""
    return top_n_per_key(df, key_cols, order_by, 1)


def keep_last(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the row with the highest `order_by` values for each key. Nulls sort lowest."""
    return top_n_per_key(df, key_cols, [desc(name) for name in order_by], 1)
