"""LSH banding: group n-gram sets by band hash into task-sized tiles of candidates.

Sets that share a band hash form a bucket, whose minimum ID is its leader. Buckets with the same
leader are verified together, so a set is shuffled once rather than once per band. Groups too large
for one task are split into blocks, and each pair of blocks forms a tile.

A placement assigns a set to tiles within a leader's group. It holds the set's `block` and the range
of blocks, `first` to `last`, to compare it against.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    posexplode,
    sequence,
    struct,
    when,
)

from tracklake.functions.columns import stable_bucket
from tracklake.llm.bloom import BloomFilter
from tracklake.llm.kernels import minhash
from tracklake.operators.dedupe import keep_first
from tracklake.sources.scratch import materialize


@dataclass(frozen=True)
class SimilaritySettings:
    """Similarity threshold, target recall and tuning options for MinHash LSH.

    A pair exactly at `threshold` becomes a candidate with probability `recall`; the probability is
    higher for more similar pairs. A block holds about `block_sets` sets, or fewer to stay near
    `block_ngrams`. A leader's group is considered skewed if it exceeds `crowd_blocks` blocks.
    These last three settings affect only performance.
    """

    n: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 200
    seed: int = 0
    block_sets: int = 256
    block_ngrams: int = 2**19
    crowd_blocks: int = 32

    def banding(self) -> tuple[int, int]:
        """Return the `(bands, rows)` that meet the target recall with the fewest false positives."""
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold must be in (0, 1] and recall in (0, 1)")
        for rows in range(self.max_hashes, 0, -1):
            for bands in range(1, self.max_hashes // rows + 1):
                if 1 - (1 - self.threshold**rows) ** bands >= self.recall:
                    return bands, rows
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall}"
        )


@dataclass(frozen=True)
class Buckets:
    """LSH buckets for the `sets` that share a band hash with at least one other set.

    `members` has one row per set and leader, with the bands of those buckets (`led_bands`) and the
    set's `load` as a fraction of a block. `cuts` has the block count (`blocks`) of each leader that
    needs more than one block.
    """

    similarity: SimilaritySettings
    sets: DataFrame
    members: DataFrame
    cuts: DataFrame

    @classmethod
    def of(cls, sets: DataFrame, similarity: SimilaritySettings) -> "Buckets":
        """Build the buckets, materializing them before the join so Spark can split skewed ones."""
        entries = sets.select(
            "doc_id", "set_size", posexplode("bands").alias("band", "bucket")
        )
        buckets = entries.groupBy("bucket").agg(
            F.min("doc_id").alias("leader"), count("*").alias("sets")
        )
        shared_buckets = materialize(buckets.where(col("sets") > 1).drop("sets"))
        entries, _ = BloomFilter.of(shared_buckets, col("bucket")).split(
            entries, col("bucket")
        )
        ngram_load = F.max("set_size") / similarity.block_ngrams
        load = least(
            greatest(ngram_load, lit(1 / similarity.block_sets)), lit(1)
        ).alias("load")
        members = entries.join(shared_buckets, "bucket").groupBy("doc_id", "leader")
        members = materialize(
            members.agg(collect_list("band").alias("led_bands"), load)
        )
        block_counts = members.groupBy("leader").agg(
            ceil(F.sum("load")).alias("blocks")
        )
        return cls(
            similarity,
            sets,
            members,
            materialize(block_counts.where(col("blocks") > 1)),
        )

    def has_crowd(self) -> bool:
        """Return whether any group is skewed enough to make comparing all block pairs expensive."""
        return self.cuts.where(self._is_crowd()).count() > 0

    def all_blocks(self) -> DataFrame:
        """Return placements that verify every candidate pair once."""
        members = self.members.join(self.cuts, "leader", "left").fillna(1, "blocks")
        num_blocks = col("blocks")
        return members.withColumns(
            {"block": _block_id(num_blocks), "first": lit(0), "last": num_blocks - 1}
        )

    def adjacent_blocks(self) -> DataFrame:
        """Return placements like `all_blocks`, limiting skewed groups to adjacent blocks."""
        max_offset = when(self._is_crowd(), 1).otherwise(col("blocks"))
        first = col("block") - max_offset
        last = col("block") + max_offset
        return self.all_blocks().withColumns(
            {"first": greatest("first", first), "last": least("last", last)}
        )

    def unconnected_blocks(self, roots: DataFrame) -> DataFrame:
        """Return each skewed group's placements, skipping pairs in its largest known component."""
        members = self.members.join(self.cuts.where(self._is_crowd()), "leader")
        members = members.join(roots.toDF("doc_id", "root"), "doc_id", "left")
        members = materialize(members.withColumn("root", coalesce("root", "doc_id")))
        component_loads = members.groupBy("leader", "root").agg(
            F.sum("load").alias("load")
        )
        largest_components = component_loads.groupBy("leader").agg(
            max_by("root", "load").alias("core"),
            ceil(F.sum("load") - F.max("load")).alias("outer"),
        )
        num_blocks = col("blocks")
        num_outer = col("outer")
        in_largest = col("root") == col("core")
        return members.join(
            materialize(largest_components.where(num_outer > 0)), "leader"
        ).withColumns(
            {
                "block": when(in_largest, num_outer + _block_id(num_blocks)).otherwise(
                    _block_id(num_outer)
                ),
                "first": lit(0),
                "last": when(in_largest, num_outer).otherwise(num_outer + num_blocks)
                - 1,
            }
        )

    def ngrams(self, texts: DataFrame) -> DataFrame:
        """Return one `doc_id, ngram` row per n-gram of each bucket member."""
        shingled = materialize(self._with_sets(self._own_texts(texts)))
        return shingled.select("doc_id", explode("ngrams").alias("ngram"))

    def tiles(self, texts: DataFrame, placements: DataFrame) -> GroupedData:
        """Return the full n-gram sets of the members in `placements`, grouped by tile."""
        placement = struct("leader", "led_bands", "block", "first", "last")
        doc_placements = placements.groupBy("doc_id").agg(
            collect_list(placement).alias("visits")
        )
        joined = (
            self._own_texts(texts)
            .join(doc_placements, "doc_id")
            .join(self.sets, "doc_id")
        )
        tile_rows = (
            self._with_sets(
                joined.select("doc_id", "copies", "bands", "visits", "text")
            )
            .select("doc_id", "copies", "bands", "ngrams", inline("visits"))
            .withColumn("other", explode(sequence("first", "last")))
            .withColumn("low_block", least("block", "other"))
            .withColumn("high_block", greatest("block", "other"))
        )
        return tile_rows.drop("first", "last", "other").groupBy(
            "leader", "low_block", "high_block"
        )

    def _own_texts(self, texts: DataFrame) -> DataFrame:
        """Return the text with the lowest `variant` for each bucket member.

        A Bloom filter keeps non-members out of the shuffle, so a few false positives may remain.
        """
        candidates, _ = BloomFilter.of(self.members, col("doc_id")).split(
            texts, col("doc_id")
        )
        return keep_first(candidates, ["doc_id"], ["variant"]).drop("variant")

    def _with_sets(self, texts: DataFrame) -> DataFrame:
        schema = f"{texts.drop('text').schema.toDDL()}, ngrams array<long>"
        return texts.mapInArrow(partial(minhash.with_sets, self.similarity.n), schema)

    def _is_crowd(self) -> Column:
        return col("blocks") > self.similarity.crowd_blocks


def _block_id(num_blocks: Column) -> Column:
    return stable_bucket(struct("leader", "doc_id"), num_blocks)
