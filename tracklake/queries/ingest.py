"""Queries for ingesting and auditing source data."""

from pyspark.sql import DataFrame, SparkSession

from tracklake.operators import audit, deliveries
from tracklake.plans import bronze
from tracklake.queries import inputs
from tracklake.schemas import RAW_TRACKS, TRACK_COLUMNS
from tracklake.sources.scratch import materialize


def landing_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid landing CSV lines into typed rows with their source file and line number."""
    return bronze.scan_landing(
        inputs.create_scratch_lake(spark), inputs.create_landing_folder(spark, data_dir)
    )


def landing_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid lines and count valid lines and rejection reasons per CSV file."""
    parsed_lines = materialize(
        deliveries.parse_lines(inputs.load_csv_lines(spark, data_dir))
    )
    return bronze.validate_lines(inputs.create_scratch_lake(spark), parsed_lines)


def landing_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each column's data type from its values, per CSV file."""
    return deliveries.infer_types(inputs.load_csv_lines(spark, data_dir))


def bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landing folder into bronze and return the resulting table."""
    lake = inputs.create_scratch_lake(spark)
    bronze.load_landing(lake, inputs.create_landing_folder(spark, data_dir))
    return lake.bronze.read().select(RAW_TRACKS.names)


def bronze_header_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bronze using each file's header to map columns, keeping lineage and extra fields."""
    lake = inputs.create_scratch_lake(spark)
    bronze.load_by_header(
        lake, inputs.create_landing_folder(spark, data_dir, "delivery_lines")
    )
    return lake.bronze.read()


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the typed export into bronze and return the resulting table."""
    lake = inputs.create_scratch_lake(spark)
    bronze.ingest_export(lake, inputs.table(spark, data_dir, "raw_tracks"))
    return lake.bronze.read()


def bronze_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert track updates into bronze and return every track with its change type."""
    lake = inputs.create_scratch_lake(spark)
    bronze.ingest_export(lake, inputs.table(spark, data_dir, "raw_tracks"))
    bronze.merge_updates(lake, inputs.table(spark, data_dir, "track_updates"))
    changes = lake.table("audit", "bronze_changes").read()
    merged = lake.bronze.read().select(*TRACK_COLUMNS)
    return merged.join(changes, "track_id", "left").fillna({"change": "untouched"})


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate tracks in the export and the columns with conflicting values."""
    return audit.duplicate_audit(inputs.table(spark, data_dir, "raw_tracks"))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count input, retained and dropped rows at each stage from the export to gold."""
    return audit.layer_reconciliation(inputs.table(spark, data_dir, "raw_tracks"))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct track and artist counts in the export, per genre and overall."""
    return audit.approx_distinct_counts(inputs.table(spark, data_dir, "raw_tracks"))
