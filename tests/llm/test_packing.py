import random
import zlib
from collections import defaultdict
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    generate_text,
)
from tests.llm.plans import count_shuffles
from tracklake.frames import create_small_df
from tracklake.llm import packing, queries
from tracklake.llm.kernels.bins import pack_by_dot_product
from tracklake.llm.kernels.tokens import Encoder
from tracklake.llm.packing import SequenceLimits, make_turn


@pytest.fixture(scope="module")
def vocabulary():
    return packing.load_word_vocabulary()


@pytest.fixture(scope="module")
def encode(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary.path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def token_ids_to_bytes(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


def expected_chunks(rows, encode, chunk_size=2048):
    for doc_id, text in rows:
        ids = [*encode(text), 1]
        for start in range(0, len(ids), chunk_size):
            yield doc_id, start, len(ids), token_ids_to_bytes(
                ids[start : start + chunk_size]
            )


def test_query_packs_every_token_once_with_little_padding(
    spark, data_dir, corpus, encode
):
    result_df = queries.packed_pieces(spark, data_dir)
    rows = result_df.collect()
    seq_lengths = defaultdict(int)
    assert sorted(
        (r.doc_id, r.start, r.doc_tokens, r.length, r.ids_crc32) for r in rows
    ) == [
        (*chunk, len(id_bytes) // 4, zlib.crc32(id_bytes))
        for *chunk, id_bytes in sorted(expected_chunks(corpus.items(), encode))
    ]
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == seq_lengths[row.sequence_id]
        seq_lengths[row.sequence_id] += row.length
    assert (
        max(seq_lengths.values()) <= 2048
        and np.mean(list(seq_lengths.values())) > 0.99 * 2048
    )
    assert count_shuffles(result_df) == 0


@pytest.mark.parametrize("by_word", [True, False])
def test_packs_all_edge_case_rows(odd, vocabulary, encode, by_word):
    packed_df = packing.explode_segments(
        packing.pack_documents(odd, replace(vocabulary, by_word=by_word))
    )
    rows = [
        (r.doc_id, r.start, r.doc_tokens, bytes(r.ids)) for r in packed_df.collect()
    ]
    assert sort_rows(rows) == sort_rows(
        expected_chunks((row[:2] for row in EDGE_CASE_ROWS), encode)
    )


def test_per_word_encoding_matches_full_text_encoding(spark, vocabulary, encode):
    texts = ["e ́ é", "ΟΔΟΣ Σ", "it 's it's", "a<|endoftext|>b <|", "x\x85y\x1cz 　"]
    packed_df = packing.explode_segments(
        packing.pack_documents(make_documents_df(spark, enumerate(texts)), vocabulary)
    )
    actual = [bytes(row.ids) for row in sorted(packed_df.collect())]
    assert actual == [token_ids_to_bytes([*encode(text), 1]) for text in texts]


def test_plain_word_fast_path_preserves_token_ids(vocabulary, encode):
    rng = random.Random(0)
    alphabet = [*"aZsÉßÿ×İ'.,!\")$*&-7 \n\u030c\u00a0", "the", "<|endoftext|>"]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(9))) for _ in range(5000)]
    texts += [f"{chr(code_point)}a{chr(code_point)}." for code_point in range(0x250)]
    encoder = Encoder(Path(vocabulary.path).read_text(encoding="utf-8"), by_word=True)
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == list(
        map(encode, texts)
    )


def test_instruction_packing_respects_all_sequence_limits(spark, vocabulary, encode):
    # Synthetic prompts and answers. Long prompts have short answers, and vice versa.
    rows = [
        (n, generate_text(n, n % 25), generate_text(-n, 24 - n % 25))
        for n in range(150)
    ]
    rows += [(n, "", "") for n in range(150, 200)] + [
        (200, None, generate_text(0, 200))
    ]
    examples_df = create_small_df(
        spark, rows, "doc_id long, prompt string, answer string"
    )
    turns = array(make_turn("prompt", False), make_turn("answer"))
    limits = SequenceLimits(256, 5, 100)
    sequences = packing.pack_examples(
        examples_df, turns, vocabulary, limits, pool_pieces=40
    ).collect()

    chunks_by_doc = defaultdict(list)
    for sequence in sequences:
        tokens = list(
            zip(np.frombuffer(sequence.ids, "<u4"), sequence.loss_mask, strict=True)
        )
        assert len(tokens) == sequence.n_tokens <= 256 and len(sequence.segments) <= 5
        assert sum(sequence.loss_mask) == sequence.n_loss_tokens <= 100
        for segment in sequence.segments:
            chunks_by_doc[segment.doc_id].append(
                (segment.start, tokens[segment.offset :][: segment.length])
            )
    for doc_id, prompt, answer in rows:
        expected = [(t, 0) for t in encode(prompt)] + [
            (t, 1) for t in [*encode(answer), 1]
        ]
        assert [
            token for _, chunk in sorted(chunks_by_doc[doc_id]) for token in chunk
        ] == expected
    assert [doc_id for doc_id, chunks in chunks_by_doc.items() if len(chunks) > 1] == [
        200
    ]
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)


def test_dot_product_heuristic_pairs_complementary_items():
    demands = np.array([[50, 1, 40], [50, 1, 25], [50, 1, 25], [50, 1, 10]])
    assert list(pack_by_dot_product(demands, np.array([100, 4, 50]))) == [
        [0, 3],
        [1, 2],
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(1, 20), st.just(1), st.integers(0, 8)), min_size=1)
)
def test_bin_closes_only_when_no_remaining_item_fits(items):
    demands = np.array(items)
    capacity = np.array([20, 4, 8])
    remaining = set(range(len(items)))
    for bin_items in pack_by_dot_product(demands, capacity):
        assert remaining.issuperset(bin_items) and len(set(bin_items)) == len(bin_items)
        remaining -= set(bin_items)
        free_capacity = capacity - demands[bin_items].sum(axis=0)
        assert free_capacity.min() >= 0 and not any(
            (demands[item] <= free_capacity).all() for item in remaining
        )
    assert not remaining


def test_empty_input_returns_no_sequences(empty, vocabulary):
    assert packing.pack_documents(empty, vocabulary).collect() == []
