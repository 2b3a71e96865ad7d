"""Deduplicate passages across documents using a sparse suffix array.

1. Select a content-defined anchor (the minimiser) for each window of `min_words` words. Keep only
   suffixes at anchors, about one in twenty, and only if at least two documents share the anchor.
2. Sort those suffixes in Spark. Frequent anchors are salted to spread them across tasks.
3. In each task, compare adjacent suffixes and extend matches in both directions. Windows that may
   have duplicates in another task are compared in one more shuffle, one row per window and batch.
4. Join the matched ranges back to their documents.

The result is exact: a word is repeated if it falls within `min_words` consecutive words that also
appear in another document, and it is removed if that document has a lower `doc_id`. Words are
compared verbatim; the ASCII whitespace between them is ignored.

- Null text is treated as empty. Texts under `min_words` are kept; long texts are searched in full.
- Repeats within a document are kept. Rows with the same `doc_id` and text count as one document.
- A null `doc_id` sorts last. Different texts with the same id are ordered by their hash.
- Columns other than `doc_id` and `text` are ignored, and empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    struct,
    when,
    xxhash64,
)

from tracklake.functions.columns import stable_bucket
from tracklake.llm.columns import select_id_and_text
from tracklake.llm.kernels import suffixes
from tracklake.llm.kernels.suffixes import KEY_COLUMNS, REMOVED, REPEATED, UNIQUE
from tracklake.sources.scratch import materialize

MIN_WORDS = 50
ANCHOR_WORDS = 10

# An anchor gets one salt bucket for every this many documents that contain it.
DOCUMENTS_PER_PART = 2000

_MAX_RANK = 2**63 - 1
_KEY_SCHEMA = "rank long, variant long"


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    anchor_words: int = ANCHOR_WORDS,
    documents_per_part: int = DOCUMENTS_PER_PART,
) -> DataFrame:
    """Return `doc_id, n_words, repeated_words, removed_words, spans` and deduplicated `text` per row.

    The `spans` of `start, end, removed` cover all repeated words, including those that are kept.
    Offsets are zero-based, end-exclusive and in code points of the original text.
    """
    if not 1 <= anchor_words <= min_words:
        raise ValueError("anchor_words must be from 1 to min_words")
    window_sizes = (min_words, anchor_words)
    keyed_docs = select_id_and_text(docs).withColumns(
        {"rank": coalesce("doc_id", lit(_MAX_RANK)), "variant": xxhash64("text")}
    )
    anchors = keyed_docs.mapInArrow(
        partial(suffixes.list_anchors, *window_sizes),
        f"{_KEY_SCHEMA}, anchors array<long>",
    )
    candidate_suffixes = keyed_docs.join(
        _shared_anchors(anchors, documents_per_part), KEY_COLUMNS
    ).mapInArrow(
        partial(suffixes.list_suffixes, *window_sizes),
        f"{_KEY_SCHEMA}, anchor long, parts long, before string, suffix string, positions array<long>",
    )
    salt = stable_bucket(struct(*KEY_COLUMNS), col("parts"))
    suffix_array = candidate_suffixes.repartition("anchor", salt).sortWithinPartitions(
        "anchor", "suffix"
    )
    matches = suffix_array.mapInArrow(
        partial(suffixes.match_neighbours, *window_sizes),
        f"{_KEY_SCHEMA}, start long, end long, state long, passage string",
    )
    ranges = _resolve_pending_matches(matches).groupBy(*KEY_COLUMNS)
    ranges = ranges.agg(collect_set(struct("state", "start", "end")).alias("ranges"))

    # Both joins with `keyed_docs` share a plan and a join key, so Spark shuffles the texts only once.
    return keyed_docs.join(ranges, KEY_COLUMNS, "left").mapInArrow(
        suffixes.cut_ranges,
        """doc_id long, n_words long, repeated_words long, removed_words long,
           spans array<struct<start: long, end: long, removed: boolean>>, text string""",
    )


def _shared_anchors(anchors: DataFrame, documents_per_part: int) -> DataFrame:
    """Return each document's `shared` anchors, each with its number of salt buckets (`parts`)."""
    exploded_anchor = explode(array_distinct("anchors")).alias("anchor")
    anchors = materialize(anchors).select(*KEY_COLUMNS, exploded_anchor)
    doc_counts = anchors.groupBy("anchor").count().where(col("count") > 1)
    num_buckets = ceil(col("count") / documents_per_part).alias("parts")
    shared_anchors = anchors.join(
        materialize(doc_counts.select("anchor", num_buckets)), "anchor"
    )
    return shared_anchors.groupBy(*KEY_COLUMNS).agg(
        collect_set(struct("anchor", "parts")).alias("shared")
    )


def _resolve_pending_matches(matches: DataFrame) -> DataFrame:
    """Compare passages left unresolved within their batches, and drop those that are unique.

    Ranges with a null `passage` are already resolved. They are partitioned by document instead.
    """
    doc_key = struct(*KEY_COLUMNS)
    passage_window = Window.partitionBy(
        "passage", when(col("passage").isNull(), doc_key)
    )
    state = (
        when(F.min(doc_key).over(passage_window) < doc_key, REMOVED)
        .when(F.max(doc_key).over(passage_window) > doc_key, REPEATED)
        .otherwise(col("state"))
    )
    return matches.withColumn("state", state).where(col("state") != UNIQUE)
