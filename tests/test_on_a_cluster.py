"""Tests for cluster conditions: executors lack the library and can fail, losing cached blocks."""

import subprocess
import sys

import numpy as np
import pytest

from tests import brute_force
from tests.builders import make_blobs, make_catalogue
from tracklake.kernels import silhouette
from tracklake.operators import kmeans as kmeans_operator


def test_kmeans_recovers_from_lost_cached_blocks(spark, monkeypatch):
    original_advance = kmeans_operator._advance
    evicted_rdds = []

    def evict_blocks_then_advance(blocks, runs):
        for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            evicted_rdds.append(cached_rdd.unpersist(True))
        return original_advance(blocks, runs)

    monkeypatch.setattr(kmeans_operator, "_advance", evict_blocks_then_advance)
    points = make_blobs(300, groups=3)
    initial_centers = np.eye(3, 9)
    fit = kmeans_operator.refine_centers(
        make_catalogue(spark, points).tracks, initial_centers
    )
    assert evicted_rdds and fit.centers == pytest.approx(
        brute_force.run_lloyd(points, initial_centers)[0]
    )
    assert not spark.sparkContext._jsc.getPersistentRDDs()
