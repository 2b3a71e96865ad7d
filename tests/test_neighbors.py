import tracemalloc
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.builders import make_blobs, make_track_ids
from tests.compare import assert_same_rows
from tests.test_query_plans import get_executed_plan
from tracklake.operators.dedupe import top_n_per_key
from tracklake.queries import similarity


def make_edge_case_points(count: int) -> np.ndarray:
    """Generate points: one third duplicates, one third on a grid with distance ties, one outlier."""
    rng = np.random.default_rng(count)
    points = make_blobs(count, dimensions=4)
    points[0::3] = 0.25
    points[1::3] = rng.integers(-3, 3, points[1::3].shape)
    points[-1] = 1000
    return points


def make_record_batch(points: np.ndarray, **constants) -> pa.RecordBatch:
    offsets = np.arange(0, points.size + 1, points.shape[1], dtype=np.int32)
    vectors = pa.ListArray.from_arrays(offsets, points.ravel())
    constant_columns = {
        name: np.full(len(points), value) for name, value in constants.items()
    }
    return pa.record_batch(
        {"id": make_track_ids(len(points)), "vector": vectors, **constant_columns}
    )


def measure_peak_bytes(action) -> int:
    tracemalloc.start()
    try:
        action()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_top_n_salts_hot_keys_when_limit_is_not_pushed_down(spark):
    top_n_df = top_n_per_key(
        spark.range(30_000).selectExpr("id", "id % 2 AS key"), ["key"], ["id"], 1500
    )
    assert "xxhash64" in get_executed_plan(top_n_df)
    assert top_n_df.agg(F.max("id"), F.count("*")).first() == (2999, 3000)


@pytest.fixture(scope="module")
def exact(data_dir):
    ids, points = brute_force.compute_z_scores(data_dir)
    return brute_force.find_nearest_neighbors(
        ids, points, dict.fromkeys(range(len(ids)), 5)
    )


def test_all_track_neighbors_match_brute_force(spark, data_dir, exact):
    assert_same_rows(similarity.all_track_neighbors(spark, data_dir).collect(), exact)


def test_approximate_neighbors_have_high_recall(spark, data_dir, exact):
    vectors = dict(zip(*brute_force.compute_z_scores(data_dir)))
    kth_distances = {
        track_id: distance for track_id, rank, _, distance in exact if rank == 5
    }
    rows = sorted(similarity.approx_track_neighbors(spark, data_dir).collect())
    assert [row[:2] for row in rows] == [row[:2] for row in exact]
    non_self_pairs = {
        (row.id, row.neighbor_id) for row in rows if row.id != row.neighbor_id
    }
    assert len(non_self_pairs) == len(rows)
    true_distances = [
        np.linalg.norm(vectors[row.id] - vectors[row.neighbor_id]) for row in rows
    ]
    assert np.allclose([row.distance for row in rows], true_distances)
    assert (
        np.mean([row.distance <= kth_distances[row.id] + 1e-9 for row in rows]) >= 0.95
    )
