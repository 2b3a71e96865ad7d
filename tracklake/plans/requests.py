"""Batch job that generates recommendations for a table of similar-track requests."""

from pyspark.sql import DataFrame

from tracklake.operators.recommend import recommend_for_requests, unmatched_requests
from tracklake.operators.scaling import Catalogue
from tracklake.plans.outcomes import publish
from tracklake.sources.lake import Lake
from tracklake.sources.scratch import scratch_scope

REQUEST_RECOMMENDATIONS = "request_recommendations"


@scratch_scope()
def answer_request_table(
    lake: Lake, requests: DataFrame, tracks: DataFrame
) -> DataFrame:
    """Rebuild `gold/request_recommendations` from the requests and stored tracks, and return it.

    Requests whose track is missing, unknown or incomplete are written to
    `quarantine/similar_requests` with the reason.
    """
    recommendations = recommend_for_requests(requests, Catalogue.of(tracks))
    stored_df = lake.gold(REQUEST_RECOMMENDATIONS).replace(recommendations)
    publish(
        lake, "quarantine", "similar_requests", unmatched_requests(stored_df, tracks)
    )
    return stored_df
