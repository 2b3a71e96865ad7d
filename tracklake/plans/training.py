"""Jobs that train, evaluate, save and load the clustering and popularity models."""

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from tracklake.concurrency import run_concurrently
from tracklake.errors import InsufficientData, NotStored
from tracklake.models.clustering import CLUSTER_COUNT, ClusterModel
from tracklake.models.popularity import (
    ForestSettings,
    PopularityModel,
    regression_metrics,
    split_samples,
)
from tracklake.operators.scaling import Catalogue, Scaler
from tracklake.plans.outcomes import WRITTEN, Outcome, publish, withdraw
from tracklake.sources.lake import Lake
from tracklake.sources.scratch import materialize

log = logging.getLogger(__name__)

SCALER = "audio_feature_scaler"
CLUSTER_MODEL = "kmeans_audio_clusters"
POPULARITY_MODEL = "popularity_predictor"

_EVALUATIONS = {
    CLUSTER_MODEL: ["cluster_profile"],
    POPULARITY_MODEL: [
        "popularity_predictions",
        "popularity_importance",
        "popularity_metrics",
    ],
}


def save_model(
    lake: Lake, name: str, model: Scaler | ClusterModel | PopularityModel
) -> None:
    """Save a model under `name`, replacing the previous version."""
    with lake.model(name).new_version() as path:
        model.save(lake.spark, path)
    log.info("model/%s: saved to %s", name, path)


def load_scaler(lake: Lake) -> Scaler:
    """Load the saved scaler, which holds the audio features' means and standard deviations."""
    return Scaler.load(lake.spark, lake.model(SCALER).latest().path)


def load_cluster_model(lake: Lake) -> ClusterModel:
    """Load the saved k-means model."""
    return ClusterModel.load(lake.spark, lake.model(CLUSTER_MODEL).latest().path)


def load_popularity_model(lake: Lake) -> PopularityModel:
    """Load the saved random forest popularity model."""
    return PopularityModel.load(lake.spark, lake.model(POPULARITY_MODEL).latest().path)


def standardize(lake: Lake, tracks: DataFrame) -> DataFrame:
    """Return the z-scores of stored tracks, saving the fitted scaler for reuse on other tracks."""
    save_model(lake, SCALER, Catalogue.of(tracks).scaler)
    return load_scaler(lake).transform(tracks)


class ClusterTrainingResult(NamedTuple):
    """A fitted clustering model, with its cluster profiles and evaluation metrics."""

    model: ClusterModel
    profile: DataFrame


def train_cluster_model(
    lake: Lake, tracks: DataFrame, k: int = CLUSTER_COUNT, save: bool = True
) -> ClusterTrainingResult:
    """Fit and evaluate a clustering model on the available audio features of stored tracks.

    If `save` is false, the saved model and its evaluation are left unchanged.
    """
    model = ClusterModel.fit(Catalogue.of(tracks), k)
    profile = (
        publish_cluster_model(lake, model, tracks) if save else model.evaluate(tracks)
    )
    return ClusterTrainingResult(model, profile)


def publish_cluster_model(
    lake: Lake, model: ClusterModel, tracks: DataFrame
) -> DataFrame:
    """Save a clustering model, and write and return its evaluation on the tracks."""
    evaluation, _ = run_concurrently(
        lake.spark,
        lambda: lake.table("evaluation", "cluster_profile").replace(
            model.evaluate(tracks)
        ),
        lambda: save_model(lake, CLUSTER_MODEL, model),
    )
    metrics = evaluation.select("n_samples", "inertia", "silhouette").first()
    log.info("model/%s: %s", CLUSTER_MODEL, metrics.asDict())
    return evaluation


class PopularityTrainingResult(NamedTuple):
    """A fitted random forest, with its predictions, evaluation metrics and feature importances."""

    model: PopularityModel
    predictions: DataFrame
    metrics: DataFrame
    importance: DataFrame


def train_popularity_model(
    lake: Lake,
    tracks: DataFrame,
    settings: ForestSettings = ForestSettings(),
    save: bool = True,
) -> PopularityTrainingResult:
    """Train and evaluate the random forest on an 80/20 train/test split of the stored tracks.

    If `save` is false, the saved model and its evaluation are left unchanged.
    """
    samples = split_samples(tracks)
    model = PopularityModel.fit(samples, settings)

    def store_evaluation(name: str, df: DataFrame) -> DataFrame:
        return lake.table("evaluation", name).replace(df) if save else materialize(df)

    scored_df = model.score_held_out(samples).select(
        "id", "split", "popularity", "prediction"
    )
    predictions, importance, _ = run_concurrently(
        lake.spark,
        lambda: store_evaluation("popularity_predictions", scored_df),
        lambda: store_evaluation(
            "popularity_importance", model.feature_importance(lake.spark)
        ),
        lambda: save_model(lake, POPULARITY_MODEL, model) if save else None,
    )
    metrics = store_evaluation("popularity_metrics", regression_metrics(predictions))
    importance_by_feature = {
        row.feature: row.importance for row in sorted(importance.collect())
    }
    log.info("model/%s: %s", POPULARITY_MODEL, metrics.first().asDict())
    log.info("model/%s: feature importance %s", POPULARITY_MODEL, importance_by_feature)
    return PopularityTrainingResult(model, predictions, metrics, importance)


def run_training(lake: Lake, name: str, train_fn: Callable[[], DataFrame]) -> Outcome:
    """Run `train_fn`, which must save its model and return a DataFrame with `n_samples`.

    If there is insufficient data, the previous model and its evaluation tables are invalidated to
    prevent stale reads.
    """
    try:
        return Outcome("model", name, WRITTEN, train_fn().first().n_samples)
    except InsufficientData as exc:
        for table in _EVALUATIONS[name]:
            lake.table("evaluation", table).withdraw()
        return withdraw(lake, "model", name, exc)


def score_tracks(lake: Lake, tracks: DataFrame) -> list[Outcome]:
    """Score cleaned tracks with each saved model, overwriting that model's table in `scores`."""

    def predict_clusters() -> DataFrame:
        return (
            load_cluster_model(lake)
            .transform(tracks)
            .select("id", "cluster", "distance")
        )

    def predict_popularity() -> DataFrame:
        return load_popularity_model(lake).transform(tracks).select("id", "prediction")

    def write(name: str, score_fn: Callable[[], DataFrame]) -> Outcome:
        try:
            return publish(lake, "scores", name, score_fn())
        except (NotStored, InsufficientData) as exc:
            return withdraw(lake, "scores", name, exc)

    return [
        write(CLUSTER_MODEL, predict_clusters),
        write(POPULARITY_MODEL, predict_popularity),
    ]
