"""Loaders for a data directory's input tables and the base DataFrames shared across queries."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tracklake import schemas
from tracklake.errors import InsufficientData
from tracklake.frames import create_small_df
from tracklake.operators.clean import clean_columns, clean_tracks, latest_listings
from tracklake.operators.clusters import collect_centers
from tracklake.operators.scaling import Catalogue, complete_cases
from tracklake.plans.gold import GoldInputs, publish_gold
from tracklake.plans.outcomes import SKIPPED
from tracklake.sources.lake import Lake
from tracklake.sources.landing import CSV_SUFFIX, restore_landing
from tracklake.sources.scratch import materialize, create_scratch_folder

Query = Callable[..., DataFrame]

# The latest valid release year, pinned so that results do not depend on the run date.
CURRENT_YEAR = 2027

TABLES = {
    "raw_tracks": schemas.RAW_TRACKS,
    "landing_lines": schemas.LANDING_LINES,
    "delivery_lines": schemas.LANDING_LINES,
    "genre_labels": schemas.GENRE_LABELS,
    "store_records": schemas.STORE_RECORDS,
    "dated_tracks": schemas.DATED_TRACKS,
    "track_updates": schemas.TRACK_UPDATES,
    "similar_requests": schemas.SIMILAR_REQUESTS,
    "start_centers": schemas.INITIAL_CENTERS,
}


def table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLES[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and clean the raw export. The result stays lazy to allow column pruning."""
    return clean_columns(latest_listings(table(spark, data_dir, "raw_tracks")))


def load_dated_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the track catalogue that has real release dates."""
    return clean_tracks(table(spark, data_dir, "dated_tracks"), max_year=CURRENT_YEAR)


def load_complete_tracks(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Materialize id, features and extra columns for reuse, dropping tracks missing a feature."""
    tracks = silver(spark, data_dir).select(
        "id", *extra_columns, *schemas.AUDIO_FEATURES
    )
    return materialize(complete_cases(tracks))


def catalogue(spark: SparkSession, data_dir: str, *extra_columns: str) -> Catalogue:
    """Return the tracks that have every audio feature, with their z-scores."""
    return Catalogue.of(load_complete_tracks(spark, data_dir, *extra_columns))


def load_initial_centers(spark: SparkSession, data_dir: str) -> dict[int, list[float]]:
    """Load the initial cluster centers, keyed by label in ascending order."""
    return collect_centers(table(spark, data_dir, "start_centers"))


def load_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived lines of the landing folder's CSV files."""
    return table(spark, data_dir, "landing_lines").where(
        col("file_name").endswith(CSV_SUFFIX)
    )


def create_landing_folder(
    spark: SparkSession, data_dir: str, table_name: str = "landing_lines"
) -> str:
    """Restore all archived files, including non-CSV, to a scratch folder and return its path."""
    folder = create_scratch_folder(spark)
    restore_landing(table(spark, data_dir, table_name), folder)
    return folder


def create_scratch_lake(spark: SparkSession) -> Lake:
    """Create an empty lake for a single job run."""
    return Lake(spark, create_scratch_folder(spark))


def build_gold_table(tracks: DataFrame, product: str, table_name: str) -> DataFrame:
    """Publish a gold product and read back one table. Raise `InsufficientData` if skipped."""
    lake = create_scratch_lake(tracks.sparkSession)
    outcomes = publish_gold(lake, GoldInputs(tracks), [product], export=False)
    if any(outcome.status == SKIPPED for outcome in outcomes):
        raise InsufficientData(f"{product} was skipped")
    return lake.gold(table_name).read()


def empty_if_insufficient(schema: str) -> Callable[[Query], Query]:
    """Decorate a query to return an empty DataFrame with `schema` on `InsufficientData`."""

    def decorator(query: Query) -> Query:
        @wraps(query)
        def wrapper(spark: SparkSession, data_dir: str, **kwargs) -> DataFrame:
            try:
                return query(spark, data_dir, **kwargs)
            except InsufficientData:
                return create_small_df(spark, [], schema)

        return wrapper

    return decorator
