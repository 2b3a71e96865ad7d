"""Trial retraining of both models, to help decide whether to replace the saved ones."""

import logging
from collections.abc import Callable, Mapping
from typing import NamedTuple, TypeVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnan, lit

from tracklake.concurrency import run_concurrently
from tracklake.errors import InsufficientData, NotStored
from tracklake.frames import create_small_df
from tracklake.models.clustering import ClusterModel
from tracklake.models.popularity import (
    LABEL,
    ForestSettings,
    PopularityModel,
    regression_metrics,
    assign_split,
)
from tracklake.plans import training
from tracklake.sources.lake import Lake
from tracklake.sources.scratch import scratch_scope

log = logging.getLogger(__name__)

Result = TypeVar("Result")


class TrialResult(NamedTuple):
    """Stored per-track predictions (`answers`) and metrics (`scores`) for both model versions."""

    answers: DataFrame
    scores: DataFrame


@scratch_scope()
def run_trial(lake: Lake, settings: ForestSettings = ForestSettings()) -> TrialResult:
    """Train both models on silver without saving them, and evaluate them alongside the saved ones.

    Only the `trial` layer is written. Predictions and metrics are null for a saved model that is
    missing, or a trial model with too few tracks to train on.
    """
    tracks = lake.silver.read()
    cluster_result, forest_result = run_concurrently(
        lake.spark,
        lambda: _run_or_skip(
            lambda: training.train_cluster_model(lake, tracks, save=False)
        ),
        lambda: _run_or_skip(
            lambda: training.train_popularity_model(lake, tracks, settings, False)
        ),
    )
    saved_kmeans = _run_or_skip(lambda: training.load_cluster_model(lake))
    saved_forest = _run_or_skip(lambda: training.load_popularity_model(lake))

    forest_models = {
        "saved": saved_forest,
        "trial": forest_result and forest_result.model,
    }
    cluster_models = {
        "saved": saved_kmeans,
        "trial": cluster_result and cluster_result.model,
    }
    predictions = lake.table("trial", "answers").replace(
        compare_models(tracks, forest_models, cluster_models)
    )

    profiles = {
        "saved": saved_kmeans and saved_kmeans.evaluate(tracks),
        "trial": cluster_result and cluster_result.profile,
    }
    metrics = create_small_df(
        lake.spark,
        [
            _version_metrics(version, profile, predictions)
            for version, profile in profiles.items()
        ],
        "version string, silhouette double, mse double, r2 double",
    )
    return TrialResult(predictions, lake.table("trial", "scores").replace(metrics))


def compare_models(
    tracks: DataFrame,
    forest_models: Mapping[str, PopularityModel | None],
    cluster_models: Mapping[str, ClusterModel | None],
) -> DataFrame:
    """Return `<version>_cluster` for every track, and `<version>_prediction` for held-out tracks.

    Each model adds a column to the same DataFrame, which avoids joins and shuffles.
    """
    regressors = {
        f"{version}_prediction": model for version, model in forest_models.items()
    }
    clusterers = {
        f"{version}_cluster": model for version, model in cluster_models.items()
    }
    df = tracks.withColumns(
        {"split": assign_split(col("id"))}
        | dict.fromkeys(regressors, lit(None).cast("double"))
        | dict.fromkeys(clusterers, lit(None).cast("int"))
    )
    # Assign clusters first, because the popularity model imputes missing features.
    for name, model in clusterers.items():
        if model:
            df = model.label(df).withColumn(name, col("cluster"))
    is_held_out = (col("split") == "test") & col(LABEL).isNotNull() & ~isnan(LABEL)
    test_df = df.where(is_held_out)
    for name, model in regressors.items():
        if model:
            test_df = model.transform(test_df.drop(name)).withColumnRenamed(
                "prediction", name
            )
    output_columns = ["id", "split", LABEL, *regressors, *clusterers]
    return test_df.select(output_columns).union(
        df.where(~is_held_out).select(output_columns)
    )


def _run_or_skip(action: Callable[[], Result]) -> Result | None:
    try:
        return action()
    except (InsufficientData, NotStored) as exc:
        log.warning("trial: one model is left out, because %s", exc)
        return None


def _version_metrics(
    version: str, profile: DataFrame | None, predictions: DataFrame
) -> tuple:
    profile_row = profile and profile.first()
    metrics_df = regression_metrics(
        predictions.withColumnRenamed(f"{version}_prediction", "prediction")
    )
    metrics = (
        version,
        profile_row and profile_row.silhouette,
        *metrics_df.select("mse", "r2").first(),
    )
    log.info("trial: the %s models have silhouette %s, test MSE %s and R2 %s", *metrics)
    return metrics
