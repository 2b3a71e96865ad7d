"""A random forest that predicts a track's popularity from its audio features."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, try_divide, var_pop, when

from tracklake.errors import InsufficientData
from tracklake.frames import require_columns, create_small_df
from tracklake.functions.columns import stable_uniform
from tracklake.functions.sql_text import identifier
from tracklake.operators.forest import ForestSettings, fit_forest, predict
from tracklake.operators.scaling import available_features
from tracklake.schemas import AUDIO_FEATURES

LABEL = "popularity"
INPUTS = (*AUDIO_FEATURES, "explicit", "duration_ms")
SEED = 42
TEST_FRACTION = 0.2

# The number of training tasks depends only on the row count, not on the cluster size.
MIN_TASKS = 8
ROWS_PER_TASK = 250_000


def fill_inputs(tracks: DataFrame, inputs: Sequence[str]) -> DataFrame:
    """Cast the input columns to double, replacing nulls and NaNs with 0."""
    return tracks.withColumns(
        {
            name: expr(f"coalesce(nanvl(double({identifier(name)}), 0D), 0D)")
            for name in inputs
        }
    )


def assign_split(
    track_id: Column, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> Column:
    """Assign train or test by id alone, so a track's split is stable as the catalogue grows."""
    return when(stable_uniform(track_id, seed) < test_fraction, "test").otherwise(
        "train"
    )


def split_samples(
    tracks: DataFrame,
    requested_inputs: Sequence[str] = INPUTS,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Return labelled tracks with `id`, `split`, available inputs (zero-filled) and the label."""
    require_columns(tracks, LABEL)
    inputs = available_features(tracks, requested_inputs)
    split = assign_split(col("id"), test_fraction, seed)
    labelled = fill_inputs(tracks.dropna(subset=LABEL), inputs)
    return labelled.select("id", split.alias("split"), *inputs, LABEL)


def regression_metrics(scored: DataFrame) -> DataFrame:
    """Return one row with the sample counts and the test split's MSE, label variance and R2."""
    is_test = col("split") == "test"
    label = when(is_test, col(LABEL).cast("double"))
    variance = when(F.min(label) == F.max(label), 0.0).otherwise(var_pop(label))
    metrics = scored.agg(
        count("*").alias("n_samples"),
        count(label).alias("n_test"),
        avg((label - col("prediction")) ** 2).alias("mse"),
        variance.alias("label_variance"),
    )
    return metrics.withColumn("r2", 1 - try_divide("mse", "label_variance"))


def rank_features(spark: SparkSession, importances: Mapping[str, float]) -> DataFrame:
    """Rank features by descending importance, breaking ties by name."""
    ranked = sorted(importances.items(), key=lambda item: (-item[1], item[0]))
    rows = [(rank, *item) for rank, item in enumerate(ranked, start=1)]
    return create_small_df(
        spark, rows, "rank_no int, feature string, importance double"
    )


@dataclass(frozen=True)
class PopularityModel:
    """A two-stage MLlib pipeline: a `VectorAssembler` followed by a random forest."""

    pipeline: PipelineModel

    @classmethod
    def fit(
        cls, samples: DataFrame, settings: ForestSettings = ForestSettings()
    ) -> "PopularityModel":
        """Fit on the train split of the `split_samples` output, which should be materialized."""
        train = samples.where(col("split") == "train")
        row_count = train.count()
        if not row_count:
            raise InsufficientData(
                "there are no tracks with a popularity to learn from"
            )
        inputs = samples.drop("id", "split", LABEL).columns
        num_partitions = max(MIN_TASKS, math.ceil(row_count / ROWS_PER_TASK))
        # Bootstrap sampling depends on row order within a partition. A deterministic order gives
        # the same forest for any input order, and the same samples if a partition is recomputed.
        partitioned = train.repartition(num_partitions, "id").sortWithinPartitions(
            *inputs, "id"
        )

        assembler = VectorAssembler(inputCols=inputs, outputCol="features")
        forest = fit_forest(
            partitioned, row_count, num_partitions, inputs, LABEL, settings
        )
        return cls(PipelineModel([assembler, forest]))

    @property
    def inputs(self) -> list[str]:
        """The model's input column names."""
        return self.pipeline.stages[0].getInputCols()

    def transform(self, tracks: DataFrame) -> DataFrame:
        """Fill missing inputs with 0 and add a `prediction` column."""
        require_columns(tracks, *self.inputs)
        assembler, forest = self.pipeline.stages
        assembled = assembler.transform(fill_inputs(tracks, self.inputs))
        return predict(forest, assembled).drop("features")

    def score_held_out(self, samples: DataFrame) -> DataFrame:
        """Return all samples, with `prediction` set only for the test split."""
        is_test = col("split") == "test"
        scored = self.transform(samples.where(is_test))
        return scored.unionByName(samples.where(~is_test), allowMissingColumns=True)

    def feature_importance(self, spark: SparkSession) -> DataFrame:
        """Return each input's share of the forest's reduction in squared error, highest first."""
        importances = self.pipeline.stages[1].featureImportances.toArray().tolist()
        return rank_features(spark, dict(zip(self.inputs, importances)))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new folder, in MLlib's format."""
        self.pipeline.write().session(spark).save(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PopularityModel":
        """Load a model written by `save`."""
        return cls(PipelineModel.read().session(spark).load(path))
