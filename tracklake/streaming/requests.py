"""Serve similar-track recommendations for a stream of requests."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tracklake.operators.cells import CellIndex
from tracklake.operators.recommend import recommend_for_requests
from tracklake.operators.scaling import Catalogue
from tracklake.sources.lake import Lake
from tracklake.streaming.feeds import start_stream

REQUEST_ANSWERS = "request_answers"

# The index serves requests for fewer results than this. Other batches search the full catalogue.
MAX_INDEXED_RECOMMENDATIONS = 500


class RequestService:
    """Serves recommendations from a catalogue stored by id and by cell to limit per-batch reads."""

    def __init__(self, lake: Lake, catalogue: Catalogue):
        vectors_df = lake.table("state", "request_vectors").replace(
            catalogue.tracks["id", "vector"]
        )
        self._lake = lake
        self._catalogue = replace(catalogue, tracks=vectors_df)
        self._index = None
        if catalogue.size:
            self._index = CellIndex.of(self._catalogue, MAX_INDEXED_RECOMMENDATIONS)

    def follow(
        self, requests_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Append each request's `similar_ids` to `gold/request_answers` exactly once.

        Retries of already processed requests are dropped before the similarity search.
        """
        table = self._lake.gold(REQUEST_ANSWERS)

        def process_batch(batch_df: DataFrame) -> None:
            new_requests_df = table.unseen(batch_df.distinct(), "request_id")
            result_df = recommend_for_requests(
                new_requests_df, self._catalogue, self._index
            )
            table.append(
                result_df.selectExpr(
                    "request_id", "track_id", "similar.id AS similar_ids"
                )
            )

        return start_stream(
            self._lake, REQUEST_ANSWERS, requests_df, process_batch, interval
        )
