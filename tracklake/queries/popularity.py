"""Queries for predicting track popularity from audio features."""

from pyspark.sql import DataFrame, SparkSession

from tracklake.errors import InsufficientData
from tracklake.models import popularity
from tracklake.models.popularity import PopularityModel
from tracklake.operators.scaling import available_features
from tracklake.plans import training
from tracklake.queries import inputs
from tracklake.sources.scratch import materialize


def feature_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each track's id, available model features and label."""
    tracks = inputs.silver(spark, data_dir)
    return tracks.select(
        "id", *available_features(tracks, popularity.INPUTS), popularity.LABEL
    )


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast features to double and impute missing values with 0, leaving the label unchanged."""
    return popularity.fill_inputs(
        feature_projection(spark, data_dir), popularity.INPUTS
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 80/20 train/test split of labelled tracks with imputed features."""
    return popularity.split_samples(inputs.silver(spark, data_dir))


def popularity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the random forest; return all labelled tracks with test set predictions."""
    tracks = materialize(feature_projection(spark, data_dir))
    return training.train_popularity_model(
        inputs.create_scratch_lake(spark), tracks
    ).predictions


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest's test set MSE and R2, or nulls if no model can be fitted."""
    samples = materialize(train_test_split(spark, data_dir))
    try:
        predictions = PopularityModel.fit(samples).score_held_out(samples)
    except InsufficientData:
        predictions = samples.selectExpr("*", "double(NULL) AS prediction")
    return popularity.regression_metrics(predictions)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by random forest importance. All scores are 0 if no model can be fitted."""
    samples = materialize(train_test_split(spark, data_dir))
    try:
        return PopularityModel.fit(samples).feature_importance(spark)
    except InsufficientData:
        return popularity.rank_features(spark, dict.fromkeys(popularity.INPUTS, 0.0))


def saved_popularity_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest on the export, save and reload it, then score the dated tracks."""
    lake = inputs.create_scratch_lake(spark)
    model = PopularityModel.fit(materialize(train_test_split(spark, data_dir)))
    training.save_model(lake, training.POPULARITY_MODEL, model)
    predictions = training.load_popularity_model(lake).transform(
        inputs.load_dated_tracks(spark, data_dir)
    )
    return predictions.select("id", "popularity", "prediction")
