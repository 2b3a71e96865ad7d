"""Profiling job for the silver table, producing one table per analysis section."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from tracklake.concurrency import run_concurrently
from tracklake.errors import InsufficientData
from tracklake.frames import require_columns
from tracklake.operators import distributions, profile, ranking
from tracklake.operators.words import word_frequency
from tracklake.plans.outcomes import Outcome, publish, withdraw
from tracklake.schemas import AUDIO_FEATURES
from tracklake.sources.lake import Lake
from tracklake.sources.scratch import scratch_scope


class Section(NamedTuple):
    """A section's transformation and the columns that must be non-null for a track to count."""

    derive: Callable[[DataFrame], DataFrame]
    needs: Sequence[str] = ()


SECTIONS = {
    "table_summary": Section(profile.table_summary),
    "missing_values": Section(profile.missing_values),
    "describe_numeric": Section(profile.describe_numeric),
    "popularity_histogram": Section(distributions.popularity_histogram, ["popularity"]),
    "popularity_density": Section(distributions.popularity_density, ["popularity"]),
    "duration_histogram": Section(distributions.duration_histogram, ["duration_ms"]),
    "feature_correlation": Section(
        partial(profile.correlation_matrix, features=AUDIO_FEATURES), AUDIO_FEATURES
    ),
    "explicit_box_stats": Section(
        distributions.explicit_box_stats, ["explicit", "popularity"]
    ),
    "explicit_share": Section(ranking.explicit_share, ["explicit"]),
    "frequent_artists": Section(ranking.frequent_artists, ["artists"]),
    "genre_word_frequency": Section(
        partial(word_frequency, column="track_genre"), ["track_genre"]
    ),
}


@scratch_scope()
def explore(lake: Lake) -> list[Outcome]:
    """Overwrite each section's exploration table, skipping sections that lack required columns.

    Each outcome's `track_total` is the number of tracks with no nulls in the required columns.
    """
    tracks = lake.silver.read()
    track_counts = _count_tracks_by_section(tracks)

    def write_section(name: str, section: Section) -> Outcome:
        try:
            require_columns(tracks, *section.needs)
            df = section.derive(tracks)
        except InsufficientData as error:
            return withdraw(lake, "exploration", name, error)
        return replace(
            publish(lake, "exploration", name, df), track_total=track_counts[name]
        )

    return run_concurrently(
        lake.spark, *(partial(write_section, *entry) for entry in SECTIONS.items())
    )


def _count_tracks_by_section(tracks: DataFrame) -> dict[str, int]:
    count_exprs = []
    for name, section in SECTIONS.items():
        if set(section.needs) <= set(tracks.columns):
            predicate = (
                " AND ".join(f"{column} IS NOT NULL" for column in section.needs)
                or "true"
            )
            count_exprs.append(f"count_if({predicate}) AS {name}")
    return tracks.selectExpr(*count_exprs).first().asDict()
