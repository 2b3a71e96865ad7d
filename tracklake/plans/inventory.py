"""Table previews and per-layer record counts for a lake."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tracklake.frames import create_small_df
from tracklake.sources.lake import Lake
from tracklake.sources.tables import KeyedTable

TABLE_LAYERS = ("bronze", "silver", "gold")


def preview(lake: Lake, layer: str, name: str, limit: int) -> DataFrame:
    """Return a table's first `limit` rows, ordered by its key, or its first column if unkeyed."""
    table = lake.table(layer, name)
    df = table.read()
    return df.orderBy(table.key if isinstance(table, KeyedTable) else df[0]).limit(
        limit
    )


def layer_counts(lake: Lake) -> DataFrame:
    """Count outputs and records per layer and in total. Each model counts as one record."""
    model_count = len(lake.stored_names("model"))
    base_counts = create_small_df(
        lake.spark,
        [
            *((layer, 0, 0) for layer in TABLE_LAYERS),
            ("model", model_count, model_count),
        ],
        "layer string, outputs long, records long",
    )
    table_counts = (
        lake.table(layer, name).read().select(lit(layer), lit(1), count("*"))
        for layer in TABLE_LAYERS
        for name in lake.stored_names(layer)
    )
    return (
        reduce(DataFrame.union, table_counts, base_counts)
        .rollup("layer")
        .agg(
            F.sum("outputs").alias("output_count"),
            F.sum("records").alias("record_count"),
        )
        .fillna({"layer": "total"})
    )
