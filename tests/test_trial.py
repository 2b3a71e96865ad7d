from pathlib import Path

import numpy as np
import pytest
from tests.builders import make_silver_df, track
from tests.test_query_plans import count_shuffled_rows
from tracklake.models.clustering import ClusterModel
from tracklake.models.popularity import ForestSettings, PopularityModel, split_samples
from tracklake.operators.scaling import Scaler
from tracklake.plans.inventory import layer_counts
from tracklake.plans.trial import compare_models

TINY_FOREST = ForestSettings(trees=2, max_depth=2)


def test_compare_models_avoids_shuffle_and_matches_standalone_predictions(spark):
    rows = (
        track(
            f"t{n}",
            energy=n / 90,
            tempo=n % 3 * 1.0 or None,
            popularity=n if n % 4 else None,
        )
        for n in range(90)
    )
    tracks_df = make_silver_df(spark, *rows)
    forest = PopularityModel.fit(split_samples(tracks_df), TINY_FOREST)
    cluster_models = {
        name: ClusterModel(Scaler.fit(tracks_df, [name]), {0: [-1.0], 1: [1.0]})
        for name in ("tempo", "energy")
    }
    result_df = compare_models(
        tracks_df, {"old": forest, "absent": None, "new": forest}, cluster_models
    )
    assert count_shuffled_rows(spark, result_df.collect) == 0
    assert result_df.count() == 90

    def collect_non_null(df, column):
        return dict(df.select("id", column).dropna().collect())

    expected = collect_non_null(
        forest.score_held_out(split_samples(tracks_df)), "prediction"
    )
    assert (
        collect_non_null(result_df, "old_prediction")
        == collect_non_null(result_df, "new_prediction")
        == expected
        != {}
    )
    assert collect_non_null(result_df, "absent_prediction") == {}
    for name, model in cluster_models.items():
        assert collect_non_null(result_df, f"{name}_cluster") == collect_non_null(
            model.transform(tracks_df), "cluster"
        )
