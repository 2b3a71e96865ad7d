"""Two-pass exact deduplication using a Bloom filter.

The first pass finds text hashes that may be duplicated. The second shuffles only those candidate
rows and compares them by full SHA-256; all other rows bypass the shuffle.

Texts are duplicates if they are identical after removing whitespace. The row with the longest
original text is kept, with ties broken by the smallest `doc_id`.

- Null text is treated as empty, and empty texts are duplicates of each other.
- A null `doc_id` sorts last. If rows tie on every criterion, exactly one is kept.
- Texts are hashed without truncation, and empty input produces an empty result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    struct,
)

from tracklake.llm.bloom import MAX_BLOCKS, BloomFilter
from tracklake.llm.columns import WHITESPACE, select_id_and_text, sanitize_text
from tracklake.operators.dedupe import keep_first
from tracklake.sources.scratch import materialize


def find_duplicate_groups(docs: DataFrame, max_blocks: int = MAX_BLOCKS) -> DataFrame:
    """Return `doc_id, keep_id, group_size, kept, text_sha256` per row, ignoring other columns.

    Each group is reduced to its top-ranked row before the shuffle. The aggregates are materialized
    so that Spark can split a skewed group across tasks when joining them back.
    """
    digest = col("text_sha256")
    rows = materialize(
        select_id_and_text(docs).select(
            "doc_id",
            _fingerprint().alias("text_sha256"),
            _dedup_sort_key()
            .withField("row", monotonically_increasing_id())
            .alias("precedence"),
        )
    )
    candidates, unique = BloomFilter.of_repeats(rows, digest, max_blocks).split(
        rows, digest
    )
    groups = candidates.groupBy(digest).agg(
        F.min("precedence").alias("winner"), count("*").alias("group_size")
    )
    with_groups = candidates.join(materialize(groups), "text_sha256")
    singletons = unique.withColumns({"winner": col("precedence"), "group_size": lit(1)})
    return with_groups.unionByName(singletons).select(
        "doc_id",
        col("winner.doc_id").alias("keep_id"),
        "group_size",
        (col("winner.row") == col("precedence.row")).alias("kept"),
        digest,
    )


def drop_exact_duplicates(docs: DataFrame, max_blocks: int = MAX_BLOCKS) -> DataFrame:
    """Deduplicate documents by text, preserving all input columns regardless of their names."""
    duplicate_filter = BloomFilter.of_repeats(docs, _fingerprint(), max_blocks)
    candidates, unique = duplicate_filter.split(docs, _fingerprint())
    ranked = candidates.select(
        struct("*").alias("row"),
        _fingerprint().alias("digest"),
        _dedup_sort_key().alias("precedence"),
    )
    return unique.union(keep_first(ranked, ["digest"], ["precedence"]).select("row.*"))


def _fingerprint() -> Column:
    return sha2(regexp_replace(sanitize_text(), f"{WHITESPACE}+", ""), 256)


def _dedup_sort_key() -> Column:
    return struct(
        (-length(sanitize_text())).alias("shortness"),
        col("doc_id").isNull().alias("nameless"),
        col("doc_id"),
    )
