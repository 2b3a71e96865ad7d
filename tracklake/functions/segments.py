"""Bucketing of popularity scores into five segments."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import lit, when


class Segment(NamedTuple):
    """A popularity range with an exclusive lower bound and an inclusive upper bound."""

    label: str
    above: int
    up_to: int


# The popularity segments, in reporting order.
SEGMENTS = (
    Segment("Very Low", 0, 20),
    Segment("Low", 20, 40),
    Segment("Medium", 40, 60),
    Segment("High", 60, 80),
    Segment("Very High", 80, 100),
)


def popularity_segment(popularity: Column, include_lowest: bool = False) -> Column:
    """Return the segment label for a popularity score, or null if no segment matches.

    A score of 0 matches no segment unless `include_lowest` assigns it to the first.
    """
    lowest = SEGMENTS[0]
    label = when(lit(include_lowest) & (popularity == lowest.above), lowest.label)
    for segment in SEGMENTS:
        in_range = (popularity > segment.above) & (popularity <= segment.up_to)
        label = label.when(in_range, segment.label)
    return label
