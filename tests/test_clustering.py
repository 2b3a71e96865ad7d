import numpy as np
import pyarrow as pa
import pytest

from tests import brute_force
from tests.builders import (
    NAN,
    make_blobs,
    make_catalogue,
    make_silver_df,
    track,
    make_tracks_from_points,
)
from tests.compare import run_sql
from tracklake import InsufficientData
from tracklake.frames import create_small_df
from tracklake.models.clustering import ClusterModel, sweep_cluster_counts
from tracklake.operators import clusters, kmeans
from tracklake.operators.scaling import Catalogue, Scaler
from tracklake.plans import training
from tracklake.queries import cleaning_sql, clusters_sql
from tracklake.queries import clusters as cluster_queries
from tracklake.queries import gold as gold_queries
from tracklake.queries.inputs_sql import IS_COMPLETE, format_per_feature


def test_scaler_uses_population_stddev_of_complete_rows(spark):
    rows = [(0.0, 0.1), (1.0, 0.1), (4.0, 0.1), (5.0, 0.1), (99.0, NAN), (None, 7.0)]
    df = create_small_df(spark, rows, "x double, constant double")
    scaler = Scaler.fit(df, df.columns)
    assert (scaler.count, scaler.means) == (4, [2.5, 0.1])
    assert scaler.deviations == [pytest.approx(2.0615528), 1.0]
    assert [row.constant for row in scaler.transform(df).collect()] == [0.0] * 4


@pytest.mark.parametrize(
    "inline_limit", [64, 0], ids=["in_the_jvm", "on_arrow_batches"]
)
def test_assign_clusters_breaks_ties_by_lowest_label(spark, monkeypatch, inline_limit):
    monkeypatch.setattr(clusters, "MAX_INLINE_COORDINATES", inline_limit)
    points = make_catalogue(spark, np.array([[0, 0], [4, 4], [-1, 0]])).tracks
    labelled = clusters.assign_clusters(
        points, {2**40: [1, 0], -7: [-1, 0], 3: [-1, 0]}
    )
    assert labelled.orderBy("id").select("cluster", "distance").collect() == [
        (-7, 1.0),
        (2**40, 5.0),
        (-7, 0.0),
    ]


@pytest.mark.parametrize(
    "collected", [512, 0], ids=["sums_collected", "sums_reduced_first"]
)
def test_refine_centers_matches_lloyd_and_keeps_empty_cluster_center(
    spark, monkeypatch, collected
):
    monkeypatch.setattr(kmeans, "MAX_COLLECTED_PARTITIONS", collected)
    points = make_blobs(600, groups=3)
    initial_centers = np.vstack([points[:3], np.full(9, 99.0)])
    centers, labels, iterations = brute_force.run_lloyd(points, initial_centers)
    fit = kmeans.refine_centers(make_catalogue(spark, points).tracks, initial_centers)
    assert fit.centers == pytest.approx(centers)
    assert (list(fit.sizes), fit.iterations) == ([*np.bincount(labels), 0], iterations)


def test_partition_is_split_into_bounded_batches(spark):
    def count_points(batches):
        for batch in batches:
            yield pa.record_batch({"points": [sum(batch["size"].to_pylist())]})

    points = spark.range(200_000, numPartitions=1).selectExpr(
        "id", "array(double(id)) AS vector"
    )
    with kmeans._cached_point_blocks(points) as blocks:
        counts = [
            row.points
            for row in blocks.mapInArrow(count_points, "points long").collect()
        ]
    assert sum(counts) == 200_000 and max(counts) <= 80_000


@pytest.mark.parametrize("count", [1, 5, 40])
@pytest.mark.parametrize("scale", [1.0, 1e-4])
def test_cluster_sums_are_exact_when_float32_precision_is_insufficient(count, scale):
    points = 5 + make_blobs(2000) * scale
    center_sets = [points[:count], points[-count:], points[[0] * count]]
    block = kmeans.kernel.WeightedPoints(np.column_stack([points, np.ones((2000, 2))]))
    for centers, sums in zip(
        center_sets, np.split(block.cluster_sums(*center_sets), 3)
    ):
        membership = brute_force.nearest(points, centers) == np.arange(count)[:, None]
        assert list(sums[:, -2]) == list(membership.sum(axis=1))
        assert sums[:, :-2] == pytest.approx(membership @ points, rel=1e-12)


def test_only_near_ties_fall_back_to_exact_search(monkeypatch):
    original_nearest = kmeans.kernel._nearest
    search_sizes = []

    def nearest_spy(points, centers):
        search_sizes.append(len(points))
        return original_nearest(points, centers)

    monkeypatch.setattr(kmeans.kernel, "_nearest", nearest_spy)
    points = make_blobs(4000)
    block = kmeans.kernel.WeightedPoints(np.column_stack([points, np.ones((4000, 2))]))
    assert block.cluster_sums(points[:8])[:, -2].sum() == 4000
    assert sum(search_sizes) < 40


def test_cluster_refine_query_matches_lloyd(spark, data_dir):
    _, points = brute_force.compute_z_scores(data_dir)
    centers, labels, iterations = brute_force.run_lloyd(
        points, brute_force.load_initial_centers(data_dir)
    )
    rows = np.array(sorted(cluster_queries.cluster_refine(spark, data_dir).collect()))
    assert rows[:, 2:-1] == pytest.approx(centers)
    assert (list(rows[:, 1]), set(rows[:, -1])) == (
        list(np.bincount(labels)),
        {iterations},
    )


def test_seeding_finds_small_outlier_cluster(spark):
    points = np.vstack([make_blobs(6000, groups=3, spread=0.3), np.full((2, 9), 90.0)])
    fit = kmeans.fit_kmeans(make_catalogue(spark, points).tracks, [4])[4]
    assert sorted(fit.sizes) == [2, 2000, 2000, 2000]


def test_cluster_count_is_min_of_k_and_distinct_points(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "SEEDING_PASSES", 1)
    points = np.array([[-1.0]] * 2000 + [[1.0]] * 2000 + [[1.001]])
    fits = kmeans.fit_kmeans(make_catalogue(spark, points).tracks, [3, 5])
    assert [list(fit.sizes) for fit in fits.values()] == [[2000, 2000, 1]] * 2


def test_best_restart_is_selected_by_final_inertia(spark, monkeypatch):
    points = np.concatenate([np.linspace(0, 10, 200), [30] * 2])[:, None]
    local_min_init = np.array([[5.0], [30]])
    slow_init = np.array([[0.0], [0.1]])
    initial_inertias = [
        brute_force.inertia(points, brute_force.nearest(points, c))
        for c in (local_min_init, slow_init)
    ]
    assert initial_inertias[0] < initial_inertias[1]

    inits = iter([local_min_init, slow_init])
    monkeypatch.setattr(kmeans.kernel, "first_centers", lambda *_: next(inits))
    fit = kmeans.fit_kmeans(make_catalogue(spark, points).tracks, [2], starts=2)[2]
    assert fit.centers == pytest.approx(brute_force.run_lloyd(points, slow_init)[0])
    assert fit.inertia < initial_inertias[0]


def test_sweep_supports_large_total_cluster_count(spark):
    catalogue = Catalogue.of(
        make_silver_df(spark, *make_tracks_from_points(make_blobs(100)))
    )
    assert sweep_cluster_counts(catalogue, range(2, 24), starts=1).count() == sum(
        range(2, 24)
    )


def test_gold_cluster_inertia_is_close_to_reference_fit(spark, data_dir):
    ids, points = brute_force.compute_z_scores(data_dir)
    rows = sorted(cluster_queries.audio_clusters(spark, data_dir).collect())
    labels = np.array([row.cluster for row in rows])
    means = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    assert [row.id for row in rows] == ids
    assert (brute_force.nearest(points, means) == labels).mean() >= 0.99
    assert brute_force.inertia(
        points, labels
    ) <= 1.01 * brute_force.best_inertia_of_ten_starts(points, 5)


def test_model_inertia_and_silhouette_match_brute_force(spark, data_dir):
    features = np.array(
        [row[1:] for row in run_sql(data_dir, clusters_sql.COMPLETE_CASES)[1]]
    )
    rows = sorted(cluster_queries.cluster_model(spark, data_dir).collect())
    mean = features.mean(axis=0)
    stddev = features.std(axis=0)
    points = (features - mean) / stddev
    centers = (np.array(rows)[:, 2:11] - mean) / stddev
    labels = brute_force.nearest(points, centers)
    assert [row.cluster_size for row in rows] == pytest.approx(
        np.bincount(labels), rel=0.01
    )
    assert rows[0].n_samples == len(points) == sum(row.cluster_size for row in rows)
    assert rows[0].inertia == pytest.approx(
        brute_force.inertia(points, labels), rel=1e-4
    )
    exact_silhouette = brute_force.silhouette_scores(points, labels).mean()
    assert rows[0].silhouette == pytest.approx(exact_silhouette, abs=0.005)


def test_sweep_evaluates_every_k(spark, small_data_dir):
    _, points = brute_force.compute_z_scores(small_data_dir)
    rows = sorted(cluster_queries.cluster_count_sweep(spark, small_data_dir).collect())
    for k in range(2, 9):
        fit = [row for row in rows if row.k == k]
        distances = brute_force.pairwise_distances(
            np.array([row.center for row in fit]), points
        )
        labels = distances.argmin(axis=0)
        assert [(row.cluster, row.cluster_size) for row in fit] == [
            *enumerate(np.bincount(labels))
        ]
        assert fit[0].inertia == pytest.approx((distances.min(axis=0) ** 2).sum())
        assert fit[0].inertia <= 1.03 * brute_force.best_inertia_of_ten_starts(
            points, k
        )
        exact_silhouette = brute_force.silhouette_scores(points, labels).mean()
        assert fit[0].silhouette == pytest.approx(exact_silhouette, abs=0.005)


def test_loaded_model_scales_new_data_with_training_statistics(spark, small_data_dir):
    train_features = np.array(
        [row[1:] for row in run_sql(small_data_dir, clusters_sql.COMPLETE_CASES)[1]]
    )
    _, new_features = run_sql(
        small_data_dir,
        f"SELECT {format_per_feature('{f}')} FROM ({cleaning_sql.DATED_CLEAN})"
        f" WHERE {IS_COMPLETE} ORDER BY id",
    )
    points = (
        np.array(new_features) - train_features.mean(axis=0)
    ) / train_features.std(axis=0)
    rows = sorted(
        cluster_queries.saved_cluster_scoring(spark, small_data_dir).collect()
    )
    centers = {row.cluster: row.center for row in rows}
    distances = brute_force.pairwise_distances(
        points, np.array([centers[label] for label in range(5)])
    )
    assert [row.cluster for row in rows] == list(distances.argmin(axis=1))
    assert [row.distance for row in rows] == pytest.approx(distances.min(axis=1))


def test_model_uses_available_features_and_round_trips(spark, lake):
    tracks = make_silver_df(spark, *make_tracks_from_points(make_blobs(100))).select(
        "id", "tempo", "energy"
    )
    [row] = training.train_cluster_model(lake, tracks, k=1).profile.collect()
    assert (row.cluster_size, row.silhouette, row.inertia) == (
        100,
        0.0,
        pytest.approx(200),
    )

    model = ClusterModel.fit(Catalogue.of(tracks), k=3)
    training.save_model(lake, training.CLUSTER_MODEL, model)
    assert model.scaler.features == ["energy", "tempo"]
    assert training.load_cluster_model(lake) == model


def test_clustering_raises_on_too_few_tracks_or_no_features(spark, lake):
    tracks = make_silver_df(
        spark, *make_tracks_from_points(make_blobs(99)), track("incomplete", tempo=None)
    )
    with pytest.raises(InsufficientData, match="not 99"):
        training.train_cluster_model(lake, tracks)
    with pytest.raises(InsufficientData, match="none of the features"):
        training.train_cluster_model(lake, tracks.select("id"))


def test_artist_tiers_have_near_optimal_inertia(spark, data_dir):
    rows = gold_queries.artist_tiers(spark, data_dir).orderBy("track_count").collect()
    counts, scaled, labels = np.array([row[1:] for row in rows]).T
    assert scaled == pytest.approx((counts - counts.mean()) / counts.std())
    assert list(labels) == sorted(labels) and set(labels) == set(range(5))
    optimal_inertia = brute_force.optimal_inertia_1d(scaled, 5)
    assert brute_force.inertia(scaled, labels) <= 1.1 * optimal_inertia
