"""Random forest regression that trains with about one byte of memory per row per tree.

MLlib's trainer caches eight or more bytes and aggregates every row for every tree at every level.
Here, each tree skips out-of-bag rows and rows in the larger child of a split. Each task aggregates
its rows into histograms, which are shuffled by tree so that the reducers can choose the splits.

Given the same seed and partitioning, the trees match those of `RandomForestRegressor` using all
features. They are returned as a `RandomForestRegressionModel`.
"""

import json
import math
import time
import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial
from operator import add, itemgetter

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from tracklake.concurrency import run_concurrently
from tracklake.frames import create_small_df
from tracklake.functions.sql_text import identifier
from tracklake.kernels import forest as kernel
from tracklake.kernels.bootstrap import plan_stretches
from tracklake.kernels.vectors import row_slices
from tracklake.session import task_heap_mb
from tracklake.sources import files
from tracklake.sources.scratch import create_scratch_folder, scratch_scope

SEED = 42

MIN_STATISTICS_MB = 32
MAX_STATISTICS_MB = 512

# Minimum sample size for the quantile bin edges, as in MLlib. Training still uses all rows.
MIN_ROWS_FOR_EDGES = 10_000

# Plan bootstrap draws for this multiple of the mean partition size. Larger ones just take longer.
_HEADROOM_FACTOR = 1.03

# Maximum partitions a task samples together, which is faster than sampling them sequentially.
_MAX_PARTITIONS_PER_TASK = 5

_LEAF = "_leaf"
_BLOCKS_SCHEMA = "labels binary, bins binary, draws binary"
_NODES_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double,"
    " impurityStats: array<double>, rawCount: long, gain: double, leftChild: int, rightChild: int,"
    " split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>,"
    " numCategories: int>>"
)


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. Each additional level doubles the shuffled statistics.

    `statistics_mb` is the per-task memory budget for those statistics. A larger budget means fewer
    passes over the samples. By default, it is derived from the memory available to a task.
    """

    trees: int = 100
    max_depth: int = 8
    max_bins: int = 32
    statistics_mb: int | None = None
    seed: int = SEED


def fit_forest(
    rows: DataFrame,
    size: int,
    num_partitions: int,
    features: Sequence[str],
    label_col: str,
    settings: ForestSettings,
) -> RandomForestRegressionModel:
    """Train a forest on `size` rows with no missing values. Each partition must fit in a task.

    The returned model expects the feature vector in a column named `features`.
    """
    if settings.trees < 1 or settings.max_bins < 2 or not 0 <= settings.max_depth <= 30:
        raise ValueError(
            "a forest needs at least one tree, two bins and a depth from 0 to 30"
        )
    cast_exprs = (
        f"double({identifier(name)}) AS x{index}" for index, name in enumerate(features)
    )
    rows = rows.selectExpr(*cast_exprs, f"double({identifier(label_col)}) AS label")
    spark = rows.sparkSession
    num_draws = math.ceil(_HEADROOM_FACTOR * settings.trees * size / num_partitions)
    num_cores = spark.sparkContext.defaultParallelism
    num_tasks = num_cores * math.ceil(
        num_partitions / (num_cores * _MAX_PARTITIONS_PER_TASK)
    )
    with ExitStack() as cleanup:
        # Cache the rows so that binning and block packing share a single shuffle and sort.
        cleanup.callback(rows.persist().unpersist)
        edges, bootstrap_plan = run_concurrently(
            spark,
            partial(_bin_edges, rows, size, settings),
            partial(plan_stretches, num_draws, math.ceil(num_partitions / num_tasks)),
        )
        seeded_df = rows.withColumn(
            "seed", spark_partition_id().cast("long") + settings.seed + 1
        )
        pack = partial(kernel.pack, edges, settings.trees, bootstrap_plan)
        blocks = _cached(
            seeded_df.coalesce(num_tasks).mapInArrow(pack, _BLOCKS_SCHEMA).rdd, cleanup
        )
        # Each level updates `trees`. After the first, only the cached blocks are needed.
        for trees in _grow_levels(
            spark, blocks, size // num_partitions, edges, settings
        ):
            rows.unpersist()
    return _to_mllib_model(spark, trees, edges, label_col, settings)


def predict(forest: RandomForestRegressionModel, rows: DataFrame) -> DataFrame:
    """Add the forest's `prediction` column, reordering rows within each partition.

    Rows in the same leaf of one tree take similar paths through the others, so sorting by leaf
    improves CPU cache locality. Streaming DataFrames cannot be sorted and skip this step.
    """
    if not rows.isStreaming:
        tree = forest.trees[0]
        leaves_df = tree.transform(rows, {tree.predictionCol: _LEAF})
        rows = leaves_df.sortWithinPartitions(_LEAF).drop(_LEAF)
    return forest.transform(rows)


def _cached(rows: RDD, cleanup: ExitStack) -> RDD:
    cleanup.callback(rows.unpersist)
    return rows.persist(StorageLevel.MEMORY_AND_DISK)


def _bin_edges(
    rows: DataFrame, size: int, settings: ForestSettings
) -> list[np.ndarray]:
    """Compute candidate split thresholds per feature. The JVM sampler is needed to match MLlib."""
    spark = rows.sparkSession
    fraction = min(max(settings.max_bins**2, MIN_ROWS_FOR_EDGES) / size, 1.0)
    if fraction < 1:
        seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(
            settings.seed
        ).nextInt()
        sample = rows._jdf.javaRDD().sample(False, fraction, seed)
        rows = DataFrame(
            spark._jsparkSession.createDataFrame(sample, rows._jdf.schema()), spark
        )
    *columns, _ = rows.toArrow().columns
    num_bins = min(settings.max_bins, size)
    return [
        kernel.compute_bin_edges(column.to_numpy(), fraction * size, num_bins)
        for column in columns
    ]


def _statistics_mb(spark: SparkSession) -> int:
    """Budget one eighth of the per-task heap, since statistics are copied during the shuffle."""
    return min(max(task_heap_mb(spark) // 8, MIN_STATISTICS_MB), MAX_STATISTICS_MB)


def _grow_levels(
    spark: SparkSession,
    blocks: RDD,
    rows_per_partition: int,
    edges: Sequence[np.ndarray],
    settings: ForestSettings,
) -> Iterator[dict[int, np.ndarray]]:
    """Yield the trees, keyed by id, after growing each level. Only their nodes are collected."""
    sc = spark.sparkContext
    num_bins = kernel.max_bin_count(edges)
    num_reducers = min(settings.trees, sc.defaultParallelism)
    slot_bytes = len(edges) * num_bins * kernel.NODE["moments"].itemsize
    max_slots = (settings.statistics_mb or _statistics_mb(spark)) * 2**20 // slot_bytes
    trees = dict.fromkeys(range(settings.trees), np.zeros(1, kernel.NODE))
    with ExitStack() as cleanup:
        tree_states = None
        for depth in range(max(settings.max_depth, 1)):
            num_slots = {
                tree_id: int(nodes["slot"].max()) + 1
                for tree_id, nodes in trees.items()
            }
            if not (
                active_trees := [tree for tree in trees.items() if num_slots[tree[0]]]
            ):
                break
            bundles = kernel.plan_bundles(
                edges, rows_per_partition, max(num_slots.values())
            )
            build_histograms = partial(kernel.partition_histograms, bundles=bundles)
            batch_fns = (
                partial(build_histograms, dict(active_trees[batch]), depth, num_bins)
                for batch in row_slices(
                    len(active_trees), max(1, max_slots // max(num_slots.values()))
                )
            )
            partial_histograms = sc.union(
                [blocks.mapPartitions(fn) for fn in batch_fns]
            )
            histograms = partial_histograms.reduceByKey(add, num_reducers)
            if tree_states is None:
                tree_states = histograms.mapValues(partial(kernel.grow, trees[0], None))
                # Once blocks are cached, each core reads its local ones and shuffles one aggregate.
                blocks = blocks.coalesce(sc.defaultParallelism)
            else:
                joined_rdd = tree_states.join(histograms, num_reducers)
                tree_states = joined_rdd.mapValues(
                    lambda pair: kernel.grow(*pair[0], pair[1])
                )
            trees |= (
                _cached(tree_states, cleanup).mapValues(itemgetter(0)).collectAsMap()
            )
            yield trees


def _to_mllib_model(
    spark: SparkSession,
    trees: dict[int, np.ndarray],
    edges: Sequence[np.ndarray],
    label_col: str,
    settings: ForestSettings,
) -> RandomForestRegressionModel:
    """Write the trees in MLlib's format and load them, the only way it accepts prebuilt trees."""

    def build_metadata(model_type: str, **params: object) -> str:
        common = {
            "maxDepth": settings.max_depth,
            "maxBins": settings.max_bins,
            "labelCol": label_col,
        }
        metadata = {
            "class": f"org.apache.spark.ml.regression.{model_type}RegressionModel",
            "uid": f"{model_type}Regressor_{uuid.uuid4().hex[-12:]}",
            "timestamp": int(1000 * time.time()),
            "sparkVersion": spark.version,
            "paramMap": {
                "impurity": "variance",
                "seed": settings.seed,
                **common,
                **params,
            },
            "defaultParamMap": {},
        }
        return json.dumps(
            metadata | {"numFeatures": len(edges), "numTrees": len(trees)}
        )

    tree_metadata = [
        (tree_id, build_metadata("DecisionTree"), 1.0) for tree_id in trees
    ]
    nodes = (
        (tree_id, node)
        for tree_id, tree in trees.items()
        for node in _to_mllib_nodes(tree if settings.max_depth else tree[:1], edges)
    )
    with scratch_scope():
        path = create_scratch_folder(spark)
        forest_metadata = build_metadata(
            "RandomForest", numTrees=len(trees), featureSubsetStrategy="all"
        )
        files.write_text(spark, f"{path}/metadata/part-00000", forest_metadata)
        for name, rows, schema in (
            (
                "treesMetadata",
                tree_metadata,
                "treeID int, metadata string, weights double",
            ),
            ("data", nodes, _NODES_SCHEMA),
        ):
            create_small_df(spark, rows, schema).write.parquet(f"{path}/{name}")
        return RandomForestRegressionModel.read().session(spark).load(path)


def _to_mllib_nodes(tree: np.ndarray, edges: Sequence[np.ndarray]) -> Iterator[tuple]:
    variances = kernel.variance(tree["moments"].T).tolist()
    for node_id, (feature, split_bin, left_child, _, gain, moments) in enumerate(
        tree.tolist()
    ):
        count, total, _ = moments = moments.tolist()
        split_info = (-1.0, -1, -1, (-1, [], -1))
        if 0 < left_child < len(tree):
            split_info = (
                gain,
                left_child,
                left_child + 1,
                (feature, [edges[feature][split_bin]], -1),
            )
        yield (
            node_id,
            total / max(count, 1),
            variances[node_id],
            moments,
            int(count),
            *split_info,
        )
