"""Pack examples into training sequences under three capacity constraints.

Each sequence has limits on tokens, segments and loss tokens. This is vector bin packing, solved
with the dot-product heuristic. An example is split only if it exceeds a sequence's capacity.

Each task tokenizes and packs its own partition using a bounded pool of chunks, so there is no
shuffle or key skew. Each sequence is a single row, so task retries cannot leave partial sequences.

- Null or empty text produces no tokens; every example still ends with the EOS token.
- All rows are packed, including duplicates and null `doc_id`s. Ties are broken by input order.
- Other columns are ignored, and empty input produces no sequences.
"""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    named_struct,
    size,
    substring,
    transform,
    when,
)

from tracklake.llm.columns import sanitize_text
from tracklake.llm.kernels import bins
from tracklake.llm.kernels.tokens import TOKEN_ID_DTYPE, Encoder

SEQUENCES_SCHEMA = """
    sequence_id long, n_tokens long, n_loss_tokens long,
    segments array<struct<
        doc_id: long, start: long, length: long, doc_tokens: long, offset: long, loss_tokens: long
    >>,
    ids binary, loss_mask binary
"""

CHUNK_POOL_SIZE = 4096

_SEQUENCE_BITS = 33


@dataclass(frozen=True)
class Vocabulary:
    """The path to a `tokenizers` file on the driver, and the EOS token id.

    Set `by_word` if the tokenizer lowercases, drops whitespace, and encodes runs of letters
    separately from punctuation. A text can then be tokenized word by word, so each task encodes
    each distinct word only once.
    """

    path: str
    end_id: int
    by_word: bool = False


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single sequence."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048


def load_word_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Return the lowercase word-level BPE vocabulary in `tokenizer_dir` (default: `$TOKENIZER_DIR`)."""
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return Vocabulary(
        os.path.join(tokenizer_dir, "word_bpe_49k.json"), end_id=1, by_word=True
    )


def make_turn(text: Column | str, include_in_loss: Column | bool = True) -> Column:
    """Build a turn struct. Set `include_in_loss` for responses but not prompts; null means false."""
    return named_struct(lit("text"), text, lit("bears_loss"), lit(include_in_loss))


def pack_examples(
    examples: DataFrame,
    turns: Column,
    vocabulary: Vocabulary,
    limits: SequenceLimits = SequenceLimits(),
    pool_pieces: int = CHUNK_POOL_SIZE,
) -> DataFrame:
    """Pack examples, each with a `doc_id` and an array of `turns`, into `SEQUENCES_SCHEMA` rows.

    `ids` holds unpadded little-endian uint32 token ids, and `loss_mask` holds one byte per token.
    A segment's `start` is its token offset in the example, and `offset` is its token offset in the
    sequence. Sequence ids are unique but not consecutive.
    """
    capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens])
    if capacity.min() < 1 or pool_pieces < 1:
        raise ValueError("every limit, and the pool size, must be at least 1")
    tokenizer_json = Path(vocabulary.path).read_text(encoding="utf-8")
    tokenizer_broadcast = examples.sparkSession.sparkContext.broadcast(tokenizer_json)
    end_id = vocabulary.end_id
    by_word = vocabulary.by_word
    max_tokens = limits.tokens
    max_loss_tokens = limits.loss_tokens

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = bins.examples(
            Encoder(tokenizer_broadcast.value, by_word), end_id, batches
        )
        chunks = (
            chunk
            for example in encoded
            for chunk in bins.split_example(example, max_tokens, max_loss_tokens)
        )
        first_sequence_id = TaskContext.get().partitionId() << _SEQUENCE_BITS
        return bins.to_batches(
            bins.pack_chunks(chunks, capacity, pool_pieces), first_sequence_id
        )

    input_df = examples.select(
        col("doc_id").cast("long"), _normalize_turns(turns)
    ).toDF("doc_id", "turns")
    return input_df.mapInArrow(pack_partition, SEQUENCES_SCHEMA)


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, limits: SequenceLimits = SequenceLimits()
) -> DataFrame:
    """Pack plain documents, including every token in the loss."""
    return pack_examples(docs, array(make_turn("text")), vocabulary, limits)


def explode_segments(sequences: DataFrame) -> DataFrame:
    """Return one row per segment, with its `sequence_id` and its slice of `ids`."""
    byte_offset, byte_length = (
        col(name).cast("int") * TOKEN_ID_DTYPE.itemsize for name in ("offset", "length")
    )
    segments = sequences.select(inline("segments"), "sequence_id", "ids")
    return segments.withColumn("ids", substring("ids", byte_offset + 1, byte_length))


def _normalize_turns(turns: Column) -> Column:
    """Fill nulls in `turns`, replacing a null or empty array with a single empty turn."""

    def fill_nulls(turn: Column) -> Column:
        return make_turn(
            sanitize_text(turn["text"]), turn["bears_loss"].eqNullSafe(True)
        )

    default_turns = array(make_turn(lit(""), False))
    return when(size(turns) > 0, transform(turns, fill_nulls)).otherwise(default_turns)
