"""Profile a raw export and reconcile its row counts through to the gold layer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    coalesce,
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    max_by,
    posexplode_outer,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tracklake.functions.columns import is_non_empty, split_names
from tracklake.functions.segments import popularity_segment
from tracklake.operators.clean import nan_to_null
from tracklake.schemas import AUDIO_FEATURES, TRACK_COLUMNS

# HyperLogLog sketches with 2^15 registers have a standard error of 0.6%.
SKETCH_PRECISION = 15

# Number of intermediate groups used to merge a genre's map-side sketches.
SKETCH_MERGE_GROUPS = 256


def duplicate_audit(raw: DataFrame) -> DataFrame:
    """Report each duplicated track's first and last row, and the columns with conflicting values.

    A column conflicts if its min and max differ, or if it is null in only some rows. Rows are
    pre-aggregated to these statistics per track and genre before the shuffle, in a single scan.
    """
    compared_columns = sorted(set(TRACK_COLUMNS) - {"track_id"})
    column_stats = (
        expr(
            f"struct(min({name}) AS low, max({name}) AS high, count({name}) AS n) AS of_{name}"
        )
        for name in compared_columns
    )
    listings = nan_to_null(raw.where(col("track_id").isNotNull()))
    by_genre = listings.groupBy("track_id", "track_genre").agg(
        count("*").alias("rows"),
        F.min(struct("row_no", "popularity")).alias("first"),
        F.max(struct("row_no", "popularity")).alias("last"),
        *column_stats,
    )
    differing_columns_sql = ", ".join(
        f"if(min(of_{name}.low) < max(of_{name}.high) OR sum(of_{name}.n) NOT IN (0, sum(rows)),"
        f" '{name}', NULL)"
        for name in compared_columns
    )
    by_track = by_genre.groupBy("track_id").agg(
        F.sum("rows").alias("row_count"),
        F.min("first")["row_no"].alias("first_row_no"),
        F.max("last")["row_no"].alias("last_row_no"),
        F.min("first")["popularity"].alias("first_popularity"),
        F.max("last")["popularity"].alias("last_popularity"),
        count_if(is_non_empty(col("track_genre"))).alias("genre_count"),
        expr(f"array({differing_columns_sql}) AS differing_columns"),
    )
    duplicates = by_track.where(col("row_count") > 1)
    return duplicates.withColumn(
        "differing_columns", array_compact("differing_columns")
    )


def layer_reconciliation(raw: DataFrame) -> DataFrame:
    """Count the input, kept and dropped rows of each stage, in a single pass over the export."""
    conditions = _conditions_by_product()
    by_track = (
        nan_to_null(raw)
        .groupBy("track_id")
        .agg(
            count("*").alias("listings"),
            *(
                max_by(condition, "row_no").alias(product)
                for product, condition in conditions.items()
            ),
        )
    )
    has_id = col("track_id").isNotNull()
    total_rows = zeroifnull(F.sum("listings"))
    keyed_rows = zeroifnull(F.sum(when(has_id, col("listings"))))
    track_count = count("track_id")
    stage_counts = {
        "keyed": (total_rows, keyed_rows),
        "bronze": (keyed_rows, track_count),
        "silver": (track_count, track_count),
        **{
            product: (track_count, count_if(has_id & col(product)))
            for product in conditions
        },
    }
    stages = [
        struct(
            lit(stage).alias("stage"),
            rows_in.alias("rows_in"),
            rows_kept.alias("rows_kept"),
        )
        for stage, (rows_in, rows_kept) in stage_counts.items()
    ]
    return (
        by_track.agg(array(*stages).alias("stages"))
        .select(inline("stages"))
        .withColumn("rows_dropped", col("rows_in") - col("rows_kept"))
    )


def _conditions_by_product() -> dict[str, Column]:
    """Return the condition a raw row must meet to be included in each gold product or model."""
    return {
        "artist_popularity": array_max(split_names(col("artists"))) != "",
        "genre_analysis": is_non_empty(col("track_genre")),
        "popularity_segments": popularity_segment(col("popularity")).isNotNull(),
        "audio_features": expr(
            " AND ".join(f"{name} IS NOT NULL" for name in AUDIO_FEATURES)
        ),
        "popularity_model": col("popularity").isNotNull(),
    }


def approx_distinct_counts(raw: DataFrame) -> DataFrame:
    """Return exact row counts and approximate distinct tracks and artists, per genre and overall.

    Only fixed-size HyperLogLog sketches are shuffled. They are merged in two stages so that no
    single task has to merge every sketch for a skewed genre.
    """
    exploded = raw.select(
        coalesce("track_genre", lit("")).alias("track_genre"),
        "track_id",
        posexplode_outer(split_names(col("artists"))).alias("piece_no", "artist"),
    )
    is_first_element = zeroifnull("piece_no") == 0
    # Sketches ignore empty strings. That suits artists, but empty ids must count, so hash the ids.
    track_hash = when(
        is_first_element & col("track_id").isNotNull(), xxhash64("track_id")
    )
    merge_group = spark_partition_id() % SKETCH_MERGE_GROUPS
    partial_sketches = exploded.groupBy(
        "track_genre", merge_group.alias("merge_group")
    ).agg(
        count_if(is_first_element).alias("row_count"),
        hll_sketch_agg(track_hash, SKETCH_PRECISION).alias("tracks"),
        hll_sketch_agg("artist", SKETCH_PRECISION).alias("artists"),
    )
    # A placeholder row ensures the rollup emits a grand total even when the export is empty.
    placeholder = raw.sparkSession.sql("SELECT '' AS track_genre, 0L AS row_count")
    counts = (
        partial_sketches.unionByName(placeholder, allowMissingColumns=True)
        .rollup("track_genre")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("tracks")).alias("distinct_tracks"),
            hll_sketch_estimate(hll_union_agg("artists")).alias("distinct_artists"),
        )
    )
    is_grand_total = col("track_genre").isNull()
    return (
        counts.where(is_grand_total | (col("track_genre") != ""))
        .select(when(is_grand_total, "all").otherwise("genre").alias("scope"), "*")
        .fillna({"track_genre": ""})
    )
