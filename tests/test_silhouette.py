import numpy as np
import pytest

from tests import brute_force
from tests.builders import make_blobs, make_catalogue
from tracklake.operators import silhouette
from tracklake.operators.clusters import assign_clusters
from tracklake.operators.silhouette import (
    evaluate_clusters,
    silhouette_table,
    squared_silhouette,
)
from tracklake.queries import clusters as cluster_queries


def make_clustered_df(spark, points, centers):
    return assign_clusters(
        make_catalogue(spark, points).tracks, dict(enumerate(centers))
    )


def assert_close_to_exact(rows, points, centers):
    labels = brute_force.nearest(points, centers)
    scores = brute_force.silhouette_scores(points, labels)
    assert sorted(row.cluster for row in rows) == list(np.unique(labels))
    for row in rows:
        cluster_scores = scores[labels == row.cluster]
        assert (row.cluster_size, row.silhouette) == (
            len(cluster_scores),
            pytest.approx(cluster_scores.mean(), abs=0.01),
        )
        assert row.overall_silhouette == pytest.approx(scores.mean(), abs=0.005)


def test_small_cluster_scores_are_exact_and_singleton_scores_zero(spark):
    clustered_df = make_clustered_df(
        spark, np.array([[0], [1], [4], [5], [40]]), [[0], [5], [50]]
    )
    scores = [row.silhouette for row in silhouette_table(clustered_df, 1).collect()]
    assert scores == pytest.approx([0.746032, 0.746032, 0], abs=1e-5)


def test_single_cluster_scores_zero(spark):
    clustered_df = make_clustered_df(spark, np.array([[0], [1]]), [[0], [9]])
    assert silhouette_table(clustered_df, 1).first().overall_silhouette == 0
    assert [row.score for row in squared_silhouette(clustered_df, 1).collect()] == [
        0,
        0,
    ]


def test_sampling_handles_many_duplicates_and_extreme_outlier(spark):
    blobs = make_blobs(5000, groups=3, spread=1.5)
    points = np.vstack([blobs, np.tile(blobs[0], (2500, 1)), blobs[[1]] * 300])
    rows = silhouette_table(make_clustered_df(spark, points, blobs[:3]), 9).collect()
    assert_close_to_exact(rows, points, blobs[:3])


def test_sample_size_grows_until_tolerance_is_met(spark, monkeypatch):
    original_draw, sizes = silhouette._draw_panels, []
    monkeypatch.setattr(
        silhouette,
        "_draw_panels",
        lambda *args: sizes.append(args[-1]) or original_draw(*args),
    )
    points = np.random.default_rng(0).standard_t(2, (6000, 2))
    labels = brute_force.nearest(points, np.eye(2))
    expected = brute_force.silhouette_scores(points, labels)
    for score in evaluate_clusters(
        make_clustered_df(spark, points, np.eye(2)), 2, tolerance=0.003
    ):
        assert score.silhouette == pytest.approx(
            expected[labels == score.cluster].mean(), abs=0.003
        )
    assert len(sizes) > 1 and sizes == sorted(sizes)


def test_silhouette_for_initial_centers_approximates_brute_force(spark, data_dir):
    _, points = brute_force.compute_z_scores(data_dir)
    rows = cluster_queries.silhouette(spark, data_dir).collect()
    assert_close_to_exact(rows, points, brute_force.load_initial_centers(data_dir))


def test_squared_silhouette_handles_duplicates_and_singleton_cluster(spark):
    points = np.array([[0.1], [0.1], [0.1], [4], [6], [40]])
    centers = np.array([[0], [5], [50]])
    rows = (
        squared_silhouette(make_clustered_df(spark, points, centers), 1)
        .orderBy("id")
        .collect()
    )
    expected = brute_force.silhouette_scores(
        points, brute_force.nearest(points, centers), power=2
    )
    assert [row.score for row in rows] == pytest.approx(expected, abs=1e-12)


def test_squared_silhouette_for_initial_centers_matches_brute_force(
    spark, small_data_dir
):
    ids, points = brute_force.compute_z_scores(small_data_dir)
    labels = brute_force.nearest(
        points, brute_force.load_initial_centers(small_data_dir)
    )
    rows = sorted(cluster_queries.squared_silhouette(spark, small_data_dir).collect())
    assert [row[:2] for row in rows] == list(zip(ids, labels))
    expected = brute_force.silhouette_scores(points, labels, power=2)
    assert [row.score for row in rows] == pytest.approx(expected, abs=1e-10)
