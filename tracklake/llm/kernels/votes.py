"""TF-IDF vectorisation and k-nearest-neighbour classification of texts."""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tracklake.llm.kernels.arrays import Ragged, to_list_array, split_batches
from tracklake.llm.kernels.block_max import BlockMaxIndex
from tracklake.llm.kernels.isotonic import Calibration
from tracklake.llm.kernels.words import TokenizedTexts

# Each word also produces prefix stems of these lengths, marked with a trailing hyphen.
STEM_LENGTHS = (0, 3, 4, 5, 6)
WILDCARD_TERM = "-"

# Weight of the non-toxic prior, which limits the influence of a few distant neighbours.
PRIOR_WEIGHT = 1.0

_FAMILY_WORDS = 5
_QUERIES_PER_BATCH = 1024
_MIN_WORD_LENGTHS = np.maximum([0, *STEM_LENGTHS], 1)


class Vectors(NamedTuple):
    """A sparse matrix in coordinate (COO) format, sorted by row and term."""

    rows: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, term_counts: pa.RecordBatch | pa.Table) -> "Vectors":
        """Build a matrix from the output of `with_counts`."""
        terms = Ragged.from_arrow(term_counts["terms"])
        return cls(
            terms.owners(),
            terms.values,
            Ragged.from_arrow(term_counts["counts"]).values,
        )

    def where(self, mask: np.ndarray) -> "Vectors":
        """Return the entries selected by `mask`."""
        return Vectors(*(field[mask] for field in self))

    def tf_idf(self, idf: np.ndarray) -> "Vectors":
        """Return L2-normalised `(1 + log count) * idf` vectors, dropping terms with zero idf."""
        rows, terms, counts = self.where(idf[self.terms] > 0)
        weights = (1 + np.log(counts)) * idf[terms]
        return Vectors(
            rows, terms, weights / np.sqrt(np.bincount(rows, weights**2))[rows]
        )

    def distinct(self, num_rows: int) -> tuple["Vectors", np.ndarray]:
        """Return the deduplicated rows, sorted by terms, and each input row's index among them."""
        lengths = np.bincount(self.rows, minlength=num_rows)
        terms, values = Ragged(self.terms, lengths), Ragged(self.values, lengths)
        keys = [
            (tuple(row_terms.tolist()), row_values.tobytes())
            for row_terms, row_values in zip(terms, values)
        ]
        row_by_key = dict(sorted({key: row for row, key in enumerate(keys)}.items()))
        index_by_key = {key: index for index, key in enumerate(row_by_key)}
        unique_rows = np.fromiter(row_by_key.values(), np.int64)
        terms, values = terms.take(unique_rows), values.take(unique_rows)
        inverse = np.fromiter(map(index_by_key.get, keys), np.int64)
        return Vectors(terms.owners(), terms.values, values.values), inverse


class KnnClassifier:
    """Weighted k-nearest-neighbour classifier built from the term counts of labelled examples.

    Examples with identical vectors are merged into one neighbour that carries all their votes. For
    each neighbour, `members` is the example count, `toxic` is the toxic example count, and `first`
    is the row index of its first example.
    """

    def __init__(
        self, counts: Vectors, labels: np.ndarray, idf: np.ndarray, neighbours: int
    ):
        vectors, inverse = counts.tf_idf(idf).distinct(len(labels))
        _, self.first, self.members = np.unique(
            inverse, return_index=True, return_counts=True
        )
        self.toxic = np.bincount(inverse, labels).astype(np.int64)
        self._index = BlockMaxIndex(*vectors, len(idf))
        self._idf, self._neighbours = idf, neighbours

    def nearest(self, counts: Vectors, num_texts: int) -> tuple[Ragged, np.ndarray]:
        """Return each text's neighbour ids, nearest first, and flattened cosine similarities."""
        vectors, inverse = counts.tf_idf(self._idf).distinct(num_texts)
        num_queries = inverse.max(initial=0) + 1
        matches = []
        for start in range(0, num_queries, _QUERIES_PER_BATCH):
            queries = np.zeros(
                (min(_QUERIES_PER_BATCH, num_queries - start), len(self._idf))
            )
            entries = slice(
                *np.searchsorted(vectors.rows, [start, start + len(queries)])
            )
            queries[vectors.rows[entries] - start, vectors.terms[entries]] = (
                vectors.values[entries]
            )
            rows, neighbour_ids, cosines = self._index.search(queries, self._neighbours)
            matches.append(
                (np.bincount(rows, minlength=len(queries)), neighbour_ids, cosines)
            )
        lengths, neighbour_ids, cosines = map(np.concatenate, zip(*matches))
        return (
            Ragged(neighbour_ids, lengths).take(inverse),
            Ragged(cosines, lengths).take(inverse).values,
        )

    def votes(self, neighbours: Ragged, cosines: np.ndarray) -> np.ndarray:
        """Return each text's toxic vote fraction, weighting votes by squared cosine similarity."""
        toxic_weight, total_weight = (
            np.bincount(
                neighbours.owners(),
                cosines**2 * votes[neighbours.values],
                len(neighbours),
            )
            for votes in (self.toxic, self.members)
        )
        return toxic_weight / (total_weight + PRIOR_WEIGHT)


def count_terms(
    texts: pa.Array, vocabulary: pa.Array | None = None
) -> tuple[Vectors, pa.Array]:
    """Return each text's term frequencies and the vocabulary, which defaults to all terms seen.

    Terms are lowercased alphanumeric runs and their prefix stems, which group inflected forms
    regardless of language.
    """
    words = TokenizedTexts(pc.utf8_lower(texts))
    parts = pc.split_pattern_regex(words.vocabulary, r"[^\pL\pN]+")
    unstemmed = parts.flatten()
    stems = [
        pc.utf8_replace_slice(unstemmed, length, 2**31, "-") for length in STEM_LENGTHS
    ]
    terms = pa.concat_arrays([unstemmed, *stems])
    vocabulary = terms.unique() if vocabulary is None else vocabulary
    codes = (
        pc.index_in(terms, vocabulary)
        .fill_null(-1)
        .to_numpy()
        .reshape(1 + len(stems), -1)
        .T
    )
    is_valid = (codes >= 0) & (
        pc.utf8_length(unstemmed).to_numpy()[:, None] >= _MIN_WORD_LENGTHS
    )
    word_ids = np.repeat(pc.list_parent_indices(parts).to_numpy(), is_valid.sum(axis=1))
    term_ids = Ragged(
        codes[is_valid], np.bincount(word_ids, minlength=len(parts))
    ).take(words.codes)
    vocab_size = max(len(vocabulary), 1)
    keys = np.repeat(words.rows, term_ids.lengths) * vocab_size + term_ids.values
    keys, counts = np.unique(keys, return_counts=True)
    return Vectors(keys // vocab_size, keys % vocab_size, counts), vocabulary


def with_families(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add `family`, each text's minimum word n-gram hash, which near-duplicates tend to share."""
    for batch in split_batches(batches):
        hashes = TokenizedTexts(batch["text"]).ngram_hashes(_FAMILY_WORDS)
        min_hashes = [row.view(np.int64).min(initial=2**63 - 1) for row in hashes]
        yield batch.append_column("family", pa.array(min_hashes, pa.int64()))


def doc_frequency_columns(num_selections: int) -> list[str]:
    """Return the count column names of `count_by_selection`, alternating clean and toxic."""
    return [
        f"{label}_{index}"
        for index in range(num_selections)
        for label in ("clean", "toxic")
    ]


def count_by_selection(
    exclusion_terms: Sequence[Sequence[str]], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute per-batch document frequencies by `term` and `label` for each feature selection.

    Selection n excludes `fold` n and any text that contains a term in `exclusion_terms[n]`.
    """
    names = ["term", *doc_frequency_columns(len(exclusion_terms))]
    for batch in split_batches(batches):
        counts, vocabulary = count_terms(batch["text"])
        keys = batch["label"].to_numpy()[counts.rows] * len(vocabulary) + counts.terms
        columns = []
        for held_out_fold, terms in enumerate(exclusion_terms):
            is_included = batch["fold"].to_numpy() != held_out_fold
            if terms:
                is_exclusion_term = pc.is_in(vocabulary, pa.array(terms)).to_numpy(
                    zero_copy_only=False
                )
                is_included[counts.rows[is_exclusion_term[counts.terms]]] = False
            doc_freqs = np.bincount(
                keys[is_included[counts.rows]], minlength=2 * len(vocabulary)
            )
            columns += np.split(doc_freqs, 2)
        yield pa.record_batch([vocabulary, *columns], names).filter(
            np.any(columns, axis=0)
        )


def with_counts(
    vocabulary: pa.Array, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace `text` with its in-vocabulary `terms` and their `counts`."""
    for batch in split_batches(batches):
        counts, _ = count_terms(batch["text"], vocabulary)
        lengths = np.bincount(counts.rows, minlength=batch.num_rows)
        yield (
            batch.drop_columns("text")
            .append_column("terms", to_list_array(pa.array(counts.terms), lengths))
            .append_column("counts", to_list_array(pa.array(counts.values), lengths))
        )


def count_holders(
    vocabulary: pa.Array, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute the document frequency of each vocabulary `term` id within a partition."""
    doc_freqs = np.zeros(len(vocabulary), np.int64)
    for batch in split_batches(batches):
        np.add.at(doc_freqs, count_terms(batch["text"], vocabulary)[0].terms, 1)
    yield pa.record_batch({"term": np.arange(len(vocabulary)), "holders": doc_freqs})


def judge(
    vocabulary: pa.Array,
    classifier: KnnClassifier,
    example_ids: np.ndarray,
    calibration: Calibration,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each text's calibrated `score`, raw `vote`, and contributing terms and neighbours."""
    for text_batch in filter(len, batches):
        batch = pa.concat_batches(with_counts(vocabulary, [text_batch]))
        counts = Vectors.of(batch)
        neighbours, cosines = classifier.nearest(counts, batch.num_rows)
        votes = classifier.votes(neighbours, cosines)
        neighbour_fields = {
            "example_id": example_ids[classifier.first[neighbours.values]],
            "cosine": cosines,
            "examples": classifier.members[neighbours.values],
            "toxic": classifier.toxic[neighbours.values],
        }
        non_wildcard = counts.where(
            counts.terms != vocabulary.index(WILDCARD_TERM).as_py()
        )
        term_lengths = np.bincount(non_wildcard.rows, minlength=batch.num_rows)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "score": calibration(votes),
                "vote": votes,
                "terms": to_list_array(
                    vocabulary.take(non_wildcard.terms), term_lengths
                ),
                "neighbours": to_list_array(
                    pa.record_batch(neighbour_fields).to_struct_array(),
                    neighbours.lengths,
                ),
            }
        )
