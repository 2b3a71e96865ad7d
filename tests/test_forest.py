from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark import RDD, SparkContext
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor

from tests.test_query_plans import count_shuffled_rows
from tracklake.kernels import forest as kernel
from tracklake.kernels.bootstrap import draws_by_seed, plan_stretches, poisson_draws
from tracklake.models.popularity import (
    LABEL,
    MIN_TASKS,
    ForestSettings,
    PopularityModel,
)
from tracklake.operators.forest import predict
from tracklake.sources.scratch import materialize

INPUT_COLUMNS = ["energy", "loudness", "liveness", "explicit", "tempo"]


def make_training_samples(spark, size):
    """Build training rows with continuous, signed, sparse, binary and constant features."""
    rng = np.random.default_rng(size)
    energy, loudness, noise = rng.random(size), *rng.normal(size=(2, size)).round(1)
    liveness = rng.random(size) * (rng.random(size) < 0.3)
    features = (
        energy,
        loudness,
        liveness,
        1.0 * (rng.random(size) < 0.1),
        np.zeros(size),
    )
    label = (50 - 60 * abs(energy - 0.5) + 5 * loudness + 10 * noise).astype(int)
    columns = {
        "id": [f"t{n}" for n in range(size)],
        "split": ["train"] * size,
        LABEL: label,
    }
    return materialize(
        spark.createDataFrame(pa.table(columns | dict(zip(INPUT_COLUMNS, features))))
    )


def assemble_features(samples):
    return VectorAssembler(inputCols=INPUT_COLUMNS, outputCol="features").transform(
        samples
    )


def fit_mllib_forest(samples, settings):
    partitioned_df = samples.repartition(MIN_TASKS, "id").sortWithinPartitions(
        *INPUT_COLUMNS, "id"
    )
    return RandomForestRegressor(
        labelCol=LABEL,
        numTrees=settings.trees,
        maxDepth=settings.max_depth,
        maxBins=settings.max_bins,
        featureSubsetStrategy="all",
        seed=settings.seed,
    ).fit(assemble_features(partitioned_df))


@pytest.mark.parametrize("seed, planned", [(43, 3000), (-(2**40), 700)])
def test_poisson_draws_match_commons_math_regardless_of_planned_size(
    spark, seed, planned
):
    poisson = spark._jvm.org.apache.commons.math3.distribution.PoissonDistribution(1.0)
    poisson.reseedRandomGenerator(seed)
    expected = spark._jvm.java.util.Arrays.toString(poisson.sample(3000))
    assert str(poisson_draws(seed, 3000, plan_stretches(planned)).tolist()) == expected


@pytest.mark.parametrize(
    "size, settings",
    [
        (1, ForestSettings(trees=5)),
        (50, ForestSettings(trees=1, max_depth=0)),
        (
            15_000,
            ForestSettings(trees=4, max_depth=7, max_bins=100, statistics_mb=1, seed=7),
        ),
    ],
)
def test_fitted_forest_matches_mllib(spark, size, settings):
    samples = make_training_samples(spark, size)
    actual = PopularityModel.fit(samples, settings).pipeline.stages[1]
    expected = fit_mllib_forest(samples, settings)
    actual_predictions, expected_predictions = (
        dict(
            forest.transform(assemble_features(samples))
            .select("id", "prediction")
            .collect()
        )
        for forest in (actual, expected)
    )
    assert actual_predictions == expected_predictions
    assert actual.totalNumNodes == expected.totalNumNodes
    assert actual.featureImportances == expected.featureImportances


def test_training_shuffles_histograms_per_tree_not_per_node(spark):
    samples = make_training_samples(spark, 4000)
    settings = ForestSettings(trees=20)
    assert (
        count_shuffled_rows(spark, lambda: PopularityModel.fit(samples, settings))
        < 3 * 4000
    )
    assert not spark.sparkContext._jsc.getPersistentRDDs()


def make_training_block(labels, num_bins):
    """Return the labels, random bin indices for three features, and one tree's bootstrap weights."""
    rng = np.random.default_rng(num_bins)
    bins = rng.integers(0, num_bins, (3, len(labels)), np.min_scalar_type(num_bins))
    return labels.astype(float), bins, rng.poisson(1, len(labels)).astype(np.uint8)


def expected_histogram(nodes, num_bins, labels, bins, weights):
    histogram = np.zeros((3, nodes["slot"].max() + 1, len(bins), num_bins))
    for label, row_bins, weight in zip(labels, bins.T, weights):
        node = nodes[0]
        while node["gain"] > 0:
            node = nodes[node["child"] + (row_bins[node["feature"]] > node["cut"])]
        if node["slot"] != kernel.NO_SLOT:
            histogram[:, node["slot"], range(len(bins)), row_bins] += (
                weight * label ** np.arange(3)[:, None]
            )
    return histogram


@pytest.mark.parametrize(
    "lowest, step, width",
    [(-70, 1, 8), (30_000, 1, 300), (-30_000, 600, 8), (0, 0.25, 8)],
)
def test_histograms_are_exact_for_any_labels(lowest, step, width):
    block = make_training_block(lowest + step * (np.arange(1001) % 101), width)
    zero_weight_block = *block[:2], np.zeros(1001, np.uint8)
    nodes, parents = np.zeros(1, kernel.NODE), None
    for depth in range(9):
        [(_, histogram)] = kernel.partition_histograms(
            {0: nodes}, depth, width, [zero_weight_block, block]
        )
        assert np.array_equal(histogram, expected_histogram(nodes, width, *block))
        nodes, parents = kernel.grow(nodes, parents, histogram)


def test_integer_labels_are_aggregated_once_per_feature(monkeypatch):
    block = make_training_block(np.arange(32_768) % 101, 32)
    for name in ("add", "bincount"):
        monkeypatch.setattr(np, name, Mock(wraps=getattr(np, name)))
    kernel.partition_histograms({0: np.zeros(1, kernel.NODE)}, 0, 32, [block])
    assert np.add.at.call_count + np.bincount.call_count == 3


@pytest.mark.parametrize("lowest, step", [(-70, 1), (-30_000, 600), (0, 0.25)])
def test_feature_bundling_preserves_per_feature_histograms(lowest, step):
    labels, bins, weights = make_training_block(
        lowest + step * (np.arange(1001) % 101), 8
    )
    block = labels, bins % np.array([[8], [2], [5]], np.uint8), weights
    nodes, parents = np.zeros(1, kernel.NODE), None
    for depth in range(9):
        expected = expected_histogram(nodes, 8, *block)
        for bundles in ([{0: 8, 1: 2, 2: 5}], [{0: 8}, {1: 2, 2: 5}]):
            [(_, histogram)] = kernel.partition_histograms(
                {0: nodes}, depth, 8, [block], bundles
            )
            assert np.array_equal(histogram, expected)
        nodes, parents = kernel.grow(nodes, parents, expected)


def test_large_block_is_aggregated_in_two_passes_per_bundle(monkeypatch):
    labels, bins, weights = block = make_training_block(np.arange(100_000) % 101, 32)
    expected = [
        [np.bincount(feature_bins, weights * labels**power) for feature_bins in bins]
        for power in range(3)
    ]
    bundles = kernel.plan_bundles([np.arange(31)] * 3, len(labels), 1)
    for name in ("add", "bincount"):
        monkeypatch.setattr(np, name, Mock(wraps=getattr(np, name)))
    root = {0: np.zeros(1, kernel.NODE)}
    [(_, histogram)] = kernel.partition_histograms(root, 0, 32, [block], bundles)
    assert np.array_equal(histogram[:, 0], expected)
    assert np.add.at.call_count + np.bincount.call_count == 2


def test_training_shuffles_input_rows_once(spark):
    samples = make_training_samples(spark, 4000)
    settings = ForestSettings(trees=2, max_depth=1)
    assert (
        count_shuffled_rows(spark, lambda: PopularityModel.fit(samples, settings))
        < 1.1 * 4000
    )


def test_predict_sorts_batch_rows_by_leaf_without_changing_predictions(spark, tmp_path):
    samples = make_training_samples(spark, 300)
    forest = fit_mllib_forest(samples, ForestSettings(trees=3, max_depth=3))
    features_df = assemble_features(samples).coalesce(1)
    scored_rows = predict(forest, features_df).collect()
    assert sorted(scored_rows) == sorted(forest.transform(features_df).collect())
    leaf_values = [forest.trees[0].predict(row.features) for row in scored_rows[::10]]
    assert leaf_values == sorted(leaf_values)
    stream_df = spark.readStream.schema(samples.schema).parquet(str(tmp_path))
    assert (
        "Sort"
        not in predict(forest, assemble_features(stream_df))
        ._jdf.logicalPlan()
        .toString()
    )


@pytest.mark.parametrize("planned", [3000, 700])
def test_batched_draws_match_single_seed_draws(planned):
    counts = {43: 3000, -5: 1, 44: 2500}
    single_seed_plan = plan_stretches(3000)
    batched_draws = draws_by_seed(counts, plan_stretches(planned, len(counts)))
    for (seed, count), draws in zip(counts.items(), batched_draws, strict=True):
        assert np.array_equal(draws, poisson_draws(seed, count, single_seed_plan))


def test_partitions_sharing_a_task_keep_their_bootstrap_weights(spark, monkeypatch):
    samples = make_training_samples(spark, 2000)
    settings = ForestSettings(trees=3, max_depth=3)
    expected = fit_mllib_forest(samples, settings)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 2)
    actual = PopularityModel.fit(samples, settings).pipeline.stages[1]
    assert actual.featureImportances == expected.featureImportances


def test_training_collects_once_per_tree_level(spark, monkeypatch):
    samples = make_training_samples(spark, 300)
    original_collect = RDD.collect
    collected_rdds = []
    monkeypatch.setattr(
        RDD, "collect", lambda rdd: collected_rdds.append(rdd) or original_collect(rdd)
    )
    PopularityModel.fit(samples, ForestSettings(trees=2, max_depth=2))
    assert len(collected_rdds) == 2
