"""Z-score feature scaling for clustering and similarity search."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from tracklake.errors import InsufficientData
from tracklake.frames import get_existing_columns, require_columns
from tracklake.functions.sql_text import double, identifier
from tracklake.schemas import AUDIO_FEATURES
from tracklake.sources import files

_SCALER_FILE = "scaler.json"


def available_features(tracks: DataFrame, requested: Sequence[str]) -> list[str]:
    """Return the requested features that exist, in order. Raise `InsufficientData` if none do."""
    features = get_existing_columns(tracks, requested)
    if not features:
        raise InsufficientData(
            f"the input has none of the features {', '.join(requested)}"
        )
    return features


def is_complete(features: Sequence[str]) -> Column:
    """Whether none of the features is null or NaN."""
    checks = (
        f"({name} IS NOT NULL AND NOT isnan({name}))"
        for name in map(identifier, features)
    )
    return expr(" AND ".join(checks))


def complete_cases(
    tracks: DataFrame, features: Sequence[str] = AUDIO_FEATURES
) -> DataFrame:
    """The rows in which none of the features is null or NaN."""
    require_columns(tracks, *features)
    return tracks.where(is_complete(features))


@dataclass(frozen=True)
class Scaler:
    """Per-feature means and population standard deviations, fitted on `count` complete rows.

    A constant feature is assigned a standard deviation of 1, so its training values scale to 0.
    """

    features: Sequence[str]
    means: Sequence[float]
    deviations: Sequence[float]
    count: int

    @classmethod
    def fit(
        cls, tracks: DataFrame, features: Sequence[str] = AUDIO_FEATURES
    ) -> "Scaler":
        """Fit the scaler in a single pass over the rows with no missing features."""
        # Detect constant features by comparing min and max. Their computed mean and standard
        # deviation can contain floating-point error, which scaling would amplify.
        agg_exprs = (
            f"if(min({x}) < max({x}), array(avg({x}), stddev_pop({x})),"
            f" array(coalesce(min({x}), 0D), 1D))"
            for x in (f"double({identifier(name)})" for name in features)
        )
        count, *stats = (
            complete_cases(tracks, features).selectExpr("count(*)", *agg_exprs).first()
        )
        means = [mean for mean, _ in stats]
        return cls(list(features), means, [stddev or 1.0 for _, stddev in stats], count)

    def transform(self, tracks: DataFrame) -> DataFrame:
        """Drop incomplete rows and replace each feature with its z-score."""
        z_scores = {
            name: expr(sql) for name, sql in zip(self.features, self._scores_sql())
        }
        return complete_cases(tracks, self.features).withColumns(z_scores)

    def vectorize(self, tracks: DataFrame) -> DataFrame:
        """Drop incomplete rows and add a `vector` array of z-scores, keeping the raw features."""
        return complete_cases(tracks, self.features).withColumn("vector", self.vector())

    def vector(self) -> Column:
        """Return an array column of the features' z-scores."""
        return expr(f"array({', '.join(self._scores_sql())})")

    def unscale(self, vector: Sequence[float]) -> list[float]:
        """Convert a vector of z-scores back to the original feature units."""
        return [
            mean + z * stddev
            for z, mean, stddev in zip(vector, self.means, self.deviations)
        ]

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the features and their statistics to a new folder, as JSON."""
        files.write_text(spark, f"{path}/{_SCALER_FILE}", json.dumps(asdict(self)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Scaler":
        """Load a scaler written by `save`."""
        return cls(**json.loads(files.read_text(spark, f"{path}/{_SCALER_FILE}")))

    def _scores_sql(self) -> list[str]:
        return [
            f"(double({identifier(name)}) - {double(mean)}) / {double(stddev)}"
            for name, mean, stddev in zip(self.features, self.means, self.deviations)
        ]


@dataclass(frozen=True)
class Catalogue:
    """Complete tracks, unique by `id`, with a `vector` of z-scores and the fitted scaler."""

    tracks: DataFrame
    scaler: Scaler

    @classmethod
    def of(
        cls, tracks: DataFrame, features: Sequence[str] = AUDIO_FEATURES
    ) -> "Catalogue":
        """Scale the available features. `tracks` is read repeatedly and should be materialized."""
        scaler = Scaler.fit(tracks, available_features(tracks, features))
        return cls(scaler.vectorize(tracks), scaler)

    @property
    def size(self) -> int:
        """The number of tracks."""
        return self.scaler.count

    def require(self, minimum: int, purpose: str) -> None:
        """Raise `InsufficientData` if there are fewer than `minimum` tracks."""
        if self.size < minimum:
            raise InsufficientData(
                f"{purpose} needs {minimum} complete tracks, not {self.size}"
            )
