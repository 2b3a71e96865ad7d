"""Incremental counts and means, kept as running totals that support inserts and retractions.

Sums use exact decimal(38, 18) arithmetic. Retracting a value therefore cancels it exactly, and the
result does not depend on how the changes are batched.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

_TOTALS = ("track_count", "sum_", "count_")


def aggregate_deltas(
    changes: DataFrame, keys: Sequence[str], means: Mapping[str, str]
) -> DataFrame:
    """Compute each row's deltas for its group: 1 for `track_count`, and a sum and count per mean.

    A row whose `is_current` is false is a retraction, so its deltas are negated.
    """
    sign = "if(is_current, 1L, -1L)"
    exprs = [*keys, f"{sign} AS track_count"]
    for name in means.values():
        exprs.append(
            f"CAST({sign} * nvl(double({name}), 0) AS decimal(38, 18)) AS sum_{name}"
        )
        exprs.append(f"if({name} IS NULL, 0, {sign}) AS count_{name}")
    return changes.selectExpr(*exprs)


def sum_totals(totals: DataFrame, keys: Sequence[str], *aggs: Column) -> DataFrame:
    """Group by `keys`, summing the total columns and computing any extra aggregates."""
    sums = [
        expr(f"sum({name}) AS {name}")
        for name in totals.columns
        if name.startswith(_TOTALS)
    ]
    return totals.groupBy(*keys).agg(*sums, *aggs)


def to_means(totals: DataFrame, key: str, means: Mapping[str, str]) -> DataFrame:
    """Return each group's `track_count` and means, passing through any non-total columns."""
    mean_exprs = (
        f"try_divide(double(sum_{source}), count_{source}) AS {name}"
        for name, source in means.items()
    )
    other_cols = [
        name for name in totals.columns if name != key and not name.startswith(_TOTALS)
    ]
    return totals.selectExpr(key, "track_count", *mean_exprs, *other_cols)
