"""Salted join for skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tracklake.functions.columns import stable_bucket

_SALT = "_salt"


def salted_lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Left-join a potentially skewed `df` to `lookup_df`, which has one row per key.

    Rows are salted by the hash of `spread_by`, with one salt bucket per cluster core. Each lookup
    row is replicated only for the salts that occur with its key, so rare keys do not fan out.
    `df` is scanned twice.
    """
    num_salts = df.sparkSession.sparkContext.defaultParallelism
    salted_df = df.withColumn(_SALT, stable_bucket(col(spread_by), num_salts))
    salted_lookup = (
        salted_df.select(*join_keys, _SALT).distinct().join(lookup_df, list(join_keys))
    )
    return salted_df.join(salted_lookup, [*join_keys, _SALT], "left").drop(_SALT)
