"""Queries for reading and publishing JSON records in a key-value store."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import from_json, lit
from pyspark.sql.types import StructType

from tracklake.operators.ranking import top_rows
from tracklake.plans import bundles, silver
from tracklake.plans.bronze import PREVIEW_SIZE
from tracklake.queries import inputs
from tracklake.queries.gold import build_gold_aggregates
from tracklake.schemas import RAW_TRACKS, SILVER_TRACKS
from tracklake.sources.records import (
    BRONZE_PREFIX,
    SILVER_PREFIX,
    RecordStore,
    count_by_layer,
    decode_records,
    has_prefix,
    matches_pattern,
)


def _scan(
    spark: SparkSession, data_dir: str, key_filter: Column, schema: StructType
) -> DataFrame:
    """Decode matching records after quarantining malformed ones in a cheaper empty-schema pass."""
    records = inputs.table(spark, data_dir, "store_records").where(key_filter)
    silver.quarantine_undecodable(
        inputs.create_scratch_lake(spark), decode_records(records, StructType())
    )
    return decode_records(records, schema)


def keyed_prefix_scan(
    spark: SparkSession, data_dir: str, prefix: str = BRONZE_PREFIX
) -> DataFrame:
    """Read raw tracks under a key prefix, setting `valid` to false for malformed JSON."""
    return _scan(spark, data_dir, has_prefix(prefix), RAW_TRACKS)


def keyed_pattern_scan(
    spark: SparkSession, data_dir: str, pattern: str = f"{SILVER_PREFIX}*"
) -> DataFrame:
    """Read cleaned tracks whose keys match a wildcard pattern, dropping malformed records."""
    decoded = _scan(spark, data_dir, matches_pattern(pattern), SILVER_TRACKS)
    return decoded.where("valid").drop("valid")


def store_layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the store's keys and null or empty values, per layer and in total."""
    return count_by_layer(inputs.table(spark, data_dir, "store_records"))


def record_count(
    spark: SparkSession, data_dir: str, prefix: str = BRONZE_PREFIX
) -> DataFrame:
    """Count the keys under a prefix."""
    records = inputs.table(spark, data_dir, "store_records").where(has_prefix(prefix))
    return records.agg(lit(prefix).alias("prefix"), F.count("*").alias("key_count"))


def sample_records(
    spark: SparkSession, data_dir: str, count: int = PREVIEW_SIZE
) -> DataFrame:
    """Return the first `count` bronze records by key, unparsed, for spot-checking a load."""
    records = inputs.table(spark, data_dir, "store_records").where(
        has_prefix(BRONZE_PREFIX)
    )
    return top_rows(records, ["record_key"], count)


def silver_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver from the store's bronze records and return the resulting table."""
    lake = inputs.create_scratch_lake(spark)
    silver.refresh_silver_from_records(
        lake, inputs.table(spark, data_dir, "store_records")
    )
    return lake.silver.read()


def keyed_json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the cleaned tracks as keyed JSON records and read them back."""
    lake = inputs.create_scratch_lake(spark)
    silver.publish_silver_records(lake, inputs.silver(spark, data_dir))
    return RecordStore(lake).read(SILVER_PREFIX)


def gold_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four gold aggregates as keyed JSON; return each record with its track count."""
    lake = inputs.create_scratch_lake(spark)
    gold_tables = build_gold_aggregates(spark, data_dir)
    bundles.publish_bundle_records(lake, gold_tables)
    track_count = from_json("record_value", "track_count long").track_count
    published_dfs = (
        RecordStore(lake)
        .read(bundles.record_prefix(name))
        .select(lit(name).alias("table_name"), "*", track_count.alias("track_count"))
        for name in gold_tables
    )
    return reduce(DataFrame.union, published_dfs)
