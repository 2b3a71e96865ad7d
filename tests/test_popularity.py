import numpy as np
import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql.functions import expr, lit

from tests.builders import NAN, make_silver_df, track
from tracklake import InsufficientData, Lake
from tracklake.frames import create_small_df
from tracklake.models.popularity import (
    INPUTS,
    ForestSettings,
    PopularityModel,
    regression_metrics,
    split_samples,
)
from tracklake.plans import training
from tracklake.queries import popularity

SMALL_FOREST = ForestSettings(trees=8, max_depth=4)


@pytest.fixture(scope="module")
def tracks(spark):
    """Build tracks whose popularity is nonlinear in energy, peaking at 0.5. Tempo is noise."""
    points = np.random.default_rng(0).random((1500, 2)).tolist()
    rows = (
        track(
            f"t{n}",
            energy=energy,
            tempo=tempo,
            popularity=int(100 - 200 * abs(energy - 0.5)),
        )
        for n, (energy, tempo) in enumerate(points)
    )
    return make_silver_df(spark, *rows)


@pytest.fixture(scope="module")
def trained(spark, tracks, tmp_path_factory):
    lake = Lake(spark, str(tmp_path_factory.mktemp("lake")))
    return lake, training.train_popularity_model(lake, tracks, SMALL_FOREST)


def test_split_imputes_missing_features_and_drops_null_labels(spark):
    tracks = make_silver_df(
        spark,
        track("a", tempo=NAN, explicit=True, duration_ms=None),
        track("b", popularity=None),
    )
    samples = split_samples(
        tracks.select("id", "popularity", "duration_ms", "explicit", "tempo")
    )
    assert samples.columns == [
        "id",
        "split",
        "tempo",
        "explicit",
        "duration_ms",
        "popularity",
    ]
    assert samples.drop("split").collect() == [("a", 0.0, 1.0, 0.0, 50)]


def test_split_holds_out_20_percent_and_depends_only_on_id(tracks):
    def get_split_by_id(df):
        return dict(split_samples(df).select("id", "split").collect())

    split_by_id = get_split_by_id(tracks)
    assert split_by_id == get_split_by_id(
        tracks.repartition(3).withColumn("popularity", lit(1))
    )
    assert abs(list(split_by_id.values()).count("test") - 300) <= 1.6 * 1500**0.5


def test_metrics_match_mllib(trained):
    _, evaluation = trained
    test_df = evaluation.predictions.dropna()
    metrics = evaluation.metrics.first()
    assert (metrics.n_samples, metrics.n_test) == (1500, test_df.count())
    for name in ("mse", "r2"):
        evaluator = RegressionEvaluator(labelCol="popularity", metricName=name)
        assert metrics[name] == pytest.approx(evaluator.evaluate(test_df))
    assert metrics.r2 > 0.9


def test_r2_is_null_for_constant_labels(spark):
    rows = [("test", 7, 5.0)] * 3
    scored_df = create_small_df(
        spark, rows, "split string, popularity int, prediction double"
    )
    assert regression_metrics(scored_df).collect() == [(3, 3, 4.0, 0.0, None)]


def test_importance_ranks_predictive_feature_first_and_is_zero_for_constants(trained):
    rows = sorted(trained[1].importance.collect())
    assert rows[0].feature == "energy"
    assert sum(row.importance for row in rows) == pytest.approx(1)
    assert [row[1:] for row in rows[2:]] == sorted(
        (row.feature, 0.0) for row in rows[2:]
    )


def test_loaded_model_reproduces_predictions(tracks, trained):
    lake, evaluation = trained
    rescored_df = training.load_popularity_model(lake).score_held_out(
        split_samples(tracks)
    )
    assert sorted(
        rescored_df.select(evaluation.predictions.columns).collect()
    ) == sorted(evaluation.predictions.collect())


def test_predictions_are_independent_of_test_labels_and_input_order(tracks, trained):
    samples = split_samples(tracks.repartition(5))
    corrupted_df = samples.withColumn(
        "popularity", expr("if(split = 'test', -999, popularity)")
    )
    scored_df = (
        PopularityModel.fit(corrupted_df, SMALL_FOREST).score_held_out(samples).dropna()
    )
    expected = dict(
        trained[1].predictions.dropna().select("id", "prediction").collect()
    )
    assert dict(scored_df.select("id", "prediction").collect()) == pytest.approx(
        expected
    )


def test_training_raises_without_rows_label_or_features(lake, tracks):
    for invalid_df in (
        tracks.where("false"),
        tracks.drop("popularity"),
        tracks.drop(*INPUTS),
    ):
        with pytest.raises(InsufficientData):
            training.train_popularity_model(lake, invalid_df)


def test_forest_outperforms_linear_baseline_on_test_set(spark, data_dir):
    samples = (
        popularity.train_test_split(spark, data_dir)
        .toArrow()
        .to_pandas()
        .assign(bias=1.0)
    )
    train, test = (
        samples[samples.split == split_name] for split_name in ("train", "test")
    )
    columns = [*INPUTS, "bias"]
    coefficients = np.linalg.lstsq(train[columns], train.popularity)[0]
    linear_mse = ((test[columns] @ coefficients - test.popularity) ** 2).mean()

    scored = popularity.popularity_model(spark, data_dir).toArrow().to_pandas().dropna()
    assert set(scored.id) == set(test.id)
    assert scored.prediction.between(
        train.popularity.min(), train.popularity.max()
    ).all()
    assert ((scored.prediction - scored.popularity) ** 2).mean() < 0.8 * linear_mse


def test_saved_model_generalizes_to_another_catalogue(spark, small_data_dir):
    scored = (
        popularity.saved_popularity_scoring(spark, small_data_dir).toArrow().to_pandas()
    )
    assert scored.id.is_unique and scored.prediction.notna().all()
    assert (
        (scored.prediction - scored.popularity) ** 2
    ).mean() < scored.popularity.var()


def test_metrics_and_feature_importance_on_export_data(spark, small_data_dir):
    assert 0.2 < popularity.regression_metrics(spark, small_data_dir).first().r2 < 1
    importances = popularity.feature_importance(spark, small_data_dir).collect()
    assert sorted(row.feature for row in importances) == sorted(INPUTS)
    assert importances == sorted(importances, key=lambda row: -row.importance)
