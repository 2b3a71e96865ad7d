"""Self-join documents on the Jaccard similarity of their word n-grams using MinHash LSH.

1. Compute band hashes for each text and deduplicate identical n-gram sets to one representative.
2. Shuffle the band hashes and group sets that share a hash into tiles (see `banding`).
3. Verify each tile's candidate pairs on their full sets, emitting only a link count and the minimum
   connected ID per set. Pairs are never capped or dropped, and do not need to be materialized.

The tile count is quadratic in the size of a near-duplicate group, so skewed groups are first
reduced by collapsing equivalent sets to one representative (see `twins`). When only the classes are
needed, pairs that are already connected are skipped.

Words are split on ASCII whitespace and lowercased. N-grams are compared by 64-bit hash.

- A text with fewer than n words is a single n-gram. Null or blank text matches nothing.
- A link is a pair at or above the similarity threshold. Texts are compared without truncation.
- Rows that share a `doc_id` are one document. If their texts differ, one is selected by hash.
  Rows with a null `doc_id` are excluded.
- Other columns are ignored regardless of their names, and empty input produces an empty result.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when, xxhash64, zeroifnull

from tracklake.llm.banding import Buckets, SimilaritySettings
from tracklake.llm.bloom import BloomFilter
from tracklake.llm.columns import unique_column_name, select_id_and_text
from tracklake.llm.components import connected_components
from tracklake.llm.kernels import minhash
from tracklake.llm.twins import with_representatives
from tracklake.operators.dedupe import keep_first
from tracklake.sources.scratch import materialize


def similarity_classes(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    count_links: bool = True,
) -> DataFrame:
    """Cluster similar documents, returning `doc_id, class_id, n_links, representative_id` for each.

    `class_id` is the minimum ID in the document's connected component, and `representative_id` is
    the minimum ID with the same n-gram set. If `count_links` is set, `n_links` counts the other
    documents similar to it, including exact duplicates; otherwise the column is omitted.
    """
    texts = _prepare_texts(docs)
    signatures = _compute_signatures(texts, similarity)
    sets = _deduplicate_sets(signatures)
    buckets = Buckets.of(sets, similarity)
    if has_skew := buckets.has_crowd():
        sets = materialize(
            with_representatives(sets, buckets.ngrams(texts), similarity.threshold)
        )
        representatives = sets.where(
            col("can_link") & (col("doc_id") == col("stand_in"))
        )
        buckets = Buckets.of(
            representatives.withColumn("copies", col("stands_for")), similarity
        )
    else:
        sets = sets.selectExpr(
            "*", "doc_id stand_in", "copies stands_for", "true is_mutual"
        )

    if has_skew and not count_links:
        links = _find_links(texts, buckets, buckets.adjacent_blocks())
        links = links.union(
            _find_links(
                texts, buckets, buckets.unconnected_blocks(_find_component_roots(links))
            )
        )
    else:
        links = _find_links(texts, buckets, buckets.all_blocks())
    classes = signatures.join(
        _summarize_linked_sets(sets, links), "set_digest", "left"
    ).select(
        "doc_id",
        coalesce("class_id", "doc_id").alias("class_id"),
        zeroifnull("n_links").alias("n_links"),
        coalesce("representative_id", "doc_id").alias("representative_id"),
    )
    return classes if count_links else classes.drop("n_links")


def find_similar_pairs(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return similar pairs of distinct sets, by representative: `left_id < right_id, jaccard`."""
    texts = _prepare_texts(docs)
    threshold = similarity.threshold
    buckets = Buckets.of(
        _deduplicate_sets(_compute_signatures(texts, similarity)), similarity
    )
    return buckets.tiles(texts, buckets.all_blocks()).applyInArrow(
        lambda tile: minhash.tile_pairs(threshold, tile),
        "left_id long, right_id long, jaccard double",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep only rows whose `doc_id` is null or the minimum of its class, leaving them unchanged."""
    classes = similarity_classes(docs, similarity, count_links=False)
    join_key = unique_column_name(docs, "dropped_id")
    doc_id = col("doc_id").cast("long")
    duplicate_ids = materialize(
        classes.where(doc_id != col("class_id")).select(doc_id.alias(join_key))
    )
    candidates, unmatched = BloomFilter.of(duplicate_ids, col(join_key)).split(
        docs, doc_id
    )
    return unmatched.union(
        candidates.join(duplicate_ids, doc_id == col(join_key), "left_anti")
    )


def _prepare_texts(docs: DataFrame) -> DataFrame:
    docs_with_id = select_id_and_text(docs).where(col("doc_id").isNotNull())
    return docs_with_id.withColumn("variant", xxhash64("text"))


def _compute_signatures(texts: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    rng = np.random.default_rng(similarity.seed)
    multipliers = rng.integers(2**32, size=similarity.banding(), dtype=np.uint32) | 1
    signatures = texts.mapInArrow(
        partial(minhash.sign, similarity.n, multipliers),
        "doc_id long, variant long, set_digest binary, set_size long, bands array<long>",
    )
    return materialize(keep_first(signatures, ["doc_id"], ["variant"]).drop("variant"))


def _deduplicate_sets(signatures: DataFrame) -> DataFrame:
    sets = signatures.where(col("set_size") > 0).groupBy(
        "set_digest", "set_size", "bands"
    )
    return materialize(
        sets.agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
    )


def _find_links(texts: DataFrame, buckets: Buckets, placements: DataFrame) -> DataFrame:
    threshold = buckets.similarity.threshold
    links = buckets.tiles(texts, placements).applyInArrow(
        lambda tile: minhash.tile_links(threshold, tile),
        "doc_id long, links long, lowest long",
    )
    return materialize(links)


def _find_component_roots(links: DataFrame) -> DataFrame:
    return connected_components(links.select("doc_id", "lowest"))


def _summarize_linked_sets(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Derive each linked set's class ID and link count from its representative's tile results."""
    roots = _find_component_roots(links).toDF("stand_in", "root")
    link_counts = links.groupBy(col("doc_id").alias("stand_in")).agg(
        F.sum("links").alias("links")
    )
    inherits_class = col("is_mutual") | col("links").isNotNull()
    clique_size = when(col("is_mutual"), col("stands_for")).otherwise(col("copies"))
    class_id = when(inherits_class, coalesce("root", "stand_in")).otherwise(
        col("doc_id")
    )
    classes = sets.join(
        materialize(link_counts.join(roots, "stand_in", "left")), "stand_in", "left"
    )
    classes = classes.select(
        "set_digest",
        class_id.alias("class_id"),
        (zeroifnull("links") + clique_size - 1).alias("n_links"),
        col("doc_id").alias("representative_id"),
    )
    return materialize(classes.where(col("n_links") > 0))
