"""Dictionary encoding of the words in texts, so string operations run once per distinct word."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tracklake.llm.kernels.arrays import Ragged, lengths_to_offsets, ranges

# The odd number nearest to 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts:
    """Texts split into words on ASCII whitespace and dictionary-encoded.

    For each word in order, `codes` holds its index in `vocabulary` and `rows` its text's index.
    For each text, `counts` holds the word count and `offsets` the index of its first word.
    """

    def __init__(self, texts: pa.Array):
        word_lists = pc.ascii_split_whitespace(texts)
        is_nonempty = pc.binary_length(word_lists.flatten()).to_numpy() > 0
        encoded = word_lists.flatten().filter(is_nonempty).dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.codes = encoded.indices.to_numpy()
        self.rows = pc.list_parent_indices(word_lists).to_numpy()[is_nonempty]
        self.counts = np.bincount(self.rows, minlength=len(texts))
        self.offsets = lengths_to_offsets(self.counts)

    def strings(self) -> np.ndarray:
        """Return the vocabulary as Python strings."""
        return self.vocabulary.to_numpy(zero_copy_only=False)

    def ngram_hashes(self, n: int) -> Ragged:
        """Return the 64-bit hashes of each text's word n-grams, in order.

        A text with fewer than `n` words gets one hash of all its words, or none if it has no words.
        """
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, self.strings()), np.uint64)
        num_positions = len(self.codes) + len(self.counts) * n
        padded = np.zeros(num_positions + n, np.uint64)
        padded[np.arange(len(self.codes)) + self.rows * n] = hashes[self.codes]
        combined = combine_hashes(
            [padded[shift : shift + num_positions] for shift in range(n)]
        )
        counts = np.maximum(self.counts - n + 1, np.minimum(self.counts, 1))
        starts = self.offsets[:-1] + np.arange(len(counts)) * n
        return Ragged(combined[ranges(starts, counts)], counts)


def combine_hashes(hash_arrays: list[np.ndarray]) -> np.ndarray:
    """Combine unsigned arrays element-wise into order-dependent 64-bit hashes."""
    combined = np.zeros(hash_arrays[0].shape, np.uint64)
    for hashes in hash_arrays:
        combined += hashes
        combined *= _HASH_MULTIPLIER
    return combined ^ (combined >> np.uint64(32))
