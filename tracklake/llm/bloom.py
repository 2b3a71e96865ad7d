"""Bloom filters built on Spark's bitmap aggregates, used to prune rows before a shuffle.

Each key hashes to three bits within one 4 KB block, so a probe is a single broadcast join. Filters
are capped at `max_blocks` blocks. Beyond that capacity the false positive rate rises, but there are
never false negatives.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_construct_agg,
    broadcast,
    coalesce,
    col,
    conv,
    explode,
    getbit,
    lit,
    pmod,
    shiftright,
    substring,
    xxhash64,
)

from tracklake.llm.columns import unique_column_name
from tracklake.sources.scratch import materialize

# Caps a broadcast filter at 128 MB, enough for 100 million keys at a 1.5% false positive rate.
MAX_BLOCKS = 2**15

_CELL_BITS = 15
_BLOCK_CELLS = 2**_CELL_BITS
_NUM_PROBES = 3
_CELLS_PER_KEY = 64


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter, which may report false positives. `bitmaps` omits empty blocks."""

    bitmaps: DataFrame
    blocks: int

    @classmethod
    def of(
        cls, df: DataFrame, key: Column, max_blocks: int = MAX_BLOCKS
    ) -> "BloomFilter":
        """Build a filter from the keys in `df`. Scans the input twice."""
        num_blocks = min(_required_blocks(df.count()), max_blocks)
        return cls._of_cells(_hash_keys_to_cells(df, key, num_blocks), num_blocks)

    @classmethod
    def of_repeats(
        cls, df: DataFrame, key: Column, max_blocks: int = MAX_BLOCKS
    ) -> "BloomFilter":
        """Build a filter from the keys that occur more than once.

        All keys go into a counting Bloom filter, which scales with the input and stays distributed.
        Every cell of a duplicate key has a count of at least two. These cells are sparse, so they
        are folded into a filter small enough to broadcast.
        """
        if max_blocks & (max_blocks - 1):
            raise ValueError("max_blocks must be a power of two")
        counting_blocks = _required_blocks(df.count())
        counts = (
            _hash_keys_to_cells(df, key, counting_blocks)
            .groupBy("block", "cell")
            .count()
        )
        repeated_cells = materialize(counts.where(col("count") > 1).drop("count"))
        num_blocks = min(
            _required_blocks(repeated_cells.count() // _NUM_PROBES),
            counting_blocks,
            max_blocks,
        )
        return cls._of_cells(
            repeated_cells.withColumn("block", col("block") % num_blocks), num_blocks
        )

    @classmethod
    def _of_cells(cls, cells: DataFrame, num_blocks: int) -> "BloomFilter":
        bitmaps = cells.groupBy("block").agg(
            bitmap_construct_agg("cell").alias("bitmap")
        )
        return cls(bitmaps, num_blocks)

    def split(self, df: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """Split `df` into possible matches and definite non-matches without shuffling it."""
        hash_col, block_col, bitmap_col = (
            unique_column_name(df, name) for name in ("hashed", "block", "bitmap")
        )
        probed = df.withColumn(hash_col, xxhash64(key)).join(
            broadcast(self.bitmaps.toDF(block_col, bitmap_col)),
            _block_id(col(hash_col), self.blocks) == col(block_col),
            "left",
        )
        hits = [
            _is_bit_set(col(bitmap_col), cell)
            for cell in _probe_positions(col(hash_col))
        ]
        is_match = coalesce(reduce(Column.__and__, hits), lit(False))
        return tuple(
            probed.where(cond).drop(hash_col, block_col, bitmap_col)
            for cond in (is_match, ~is_match)
        )


def _required_blocks(num_keys: int) -> int:
    """Return a power-of-two block count, so folding keeps each key in the block it probes."""
    return 1 << (num_keys * _CELLS_PER_KEY // _BLOCK_CELLS).bit_length()


def _block_id(key_hash: Column, num_blocks: int) -> Column:
    return pmod(xxhash64(key_hash), lit(num_blocks))


def _probe_positions(key_hash: Column) -> list[Column]:
    shifted = (shiftright(key_hash, probe * _CELL_BITS) for probe in range(_NUM_PROBES))
    return [bits.bitwiseAND(_BLOCK_CELLS - 1) for bits in shifted]


def _hash_keys_to_cells(df: DataFrame, key: Column, num_blocks: int) -> DataFrame:
    key_hash = col("hashed")
    return df.select(xxhash64(key).alias("hashed")).select(
        _block_id(key_hash, num_blocks).alias("block"),
        explode(array(_probe_positions(key_hash))).alias("cell"),
    )


def _is_bit_set(bitmap: Column, cell: Column) -> Column:
    byte = substring(bitmap, shiftright(cell, 3).cast("int") + 1, 1)
    return getbit(conv(F.hex(byte), 16, 10).cast("int"), (cell % 8).cast("int")) == 1
