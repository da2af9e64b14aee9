"""Tests for harmonic and best-fit packing: token preservation, capacity limits and placement rules."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelftime.llm import plans, token_matrices
from shelftime.llm.best_fit import best_fit_decreasing
from shelftime.llm.harmonic_packing import HarmonicPacker, pack_documents
from shelftime.llm.pieces import Piece
from shelftime.llm.vocabularies import Vocabulary
from tests.helpers import get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    read_table_rows,
    get_tokenizer_path,
)

ROWS = [
    *EDGE_CASE_ROWS,
    *((1000 + seed, generate_text(seed, seed * 7 % 90)) for seed in range(200)),
]


@pytest.fixture(scope="module")
def word_ids():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(plans.WORD_MODEL))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def make_document_pieces(lengths):
    return [
        Piece(doc_id, length, 0, np.arange(length))
        for doc_id, length in enumerate(lengths)
    ]


def check_packing_and_get_padding_ratio(pieces, capacity):
    """Assert that sequences are contiguous from offset 0 and within capacity; return the padding ratio."""
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert [*offsets] == [*accumulate(lengths[:-1], initial=0)] and sum(
            lengths
        ) <= capacity
    return 1 - sum(piece.length for piece in pieces) / (capacity * len(sequences))


def assert_all_tokens_preserved(pieces, dtype, encode):
    actual = Counter(
        (piece.doc_id, *token)
        for piece in pieces
        for token in enumerate(np.frombuffer(piece.ids, dtype).tolist(), piece.start)
    )
    expected = (
        (doc_id, *token) for doc_id, text in ROWS for token in enumerate(encode(text))
    )
    assert actual == Counter(expected)


@settings(deadline=None, derandomize=True)
@given(
    st.lists(st.integers(1, 300), max_size=80),
    st.integers(1, 8),
    st.sampled_from([0, 0.1, 1]),
)
def test_harmonic_sequences_hold_fixed_piece_count_per_size_class(
    lengths, n_classes, max_slack
):
    packer = HarmonicPacker(100, n_classes, max_slack)
    sequences = [*packer.pack(make_document_pieces(lengths))]
    assert all(0 < sum(map(len, pieces)) <= 100 for pieces in sequences)
    tokens = sorted(
        (p.doc_id, token_id)
        for pieces in sequences
        for p in pieces
        for token_id in p.ids
    )
    assert tokens == [
        (doc_id, i) for doc_id, length in enumerate(lengths) for i in range(length)
    ]

    size_classes = [
        [packer.size_class(len(piece)) for piece in pieces] for pieces in sequences
    ]
    partial_sequences = [
        seq for seq in size_classes if set(seq) not in ({len(seq)}, {n_classes})
    ]
    assert len(partial_sequences) < max(n_classes, 2)
    if max_slack == 1:
        assert sum(map(len, sequences)) == sum(-(-length // 100) for length in lengths)


def test_splits_piece_with_excess_slack_to_fit_next_size_class():
    packer = HarmonicPacker()
    assert [*packer.piece_lengths(4000)] == [4000]
    assert [*packer.piece_lengths(4096 + 2800)] == [4096, 2048, 682, 70]
    sequences = packer.pack(make_document_pieces([1365, 2000, 1300, 2048, 1350]))
    assert [[piece.doc_id for piece in pieces] for pieces in sequences] == [
        [1, 3],
        [0, 2, 4],
    ]


def test_harmonic_packing_handles_edge_case_rows(spark, word_ids):
    vocabulary = Vocabulary.read(plans.WORD_MODEL)
    packer = HarmonicPacker(capacity=256)
    pieces = pack_documents(
        create_documents_df(spark, ROWS), vocabulary, 2, packer
    ).collect()
    assert_all_tokens_preserved(pieces, "<u4", word_ids)
    assert check_packing_and_get_padding_ratio(pieces, 256) < 0.03
    assert (
        pack_documents(
            create_documents_df(spark, ROWS[::-1]), vocabulary, 2, packer
        ).collect()
        == pieces
    )
    assert pack_documents(create_documents_df(spark, []), vocabulary, 2).collect() == []


@settings(deadline=None, derandomize=True)
@given(st.lists(st.integers(1, 64), max_size=100), st.sampled_from([64, 77]))
def test_best_fit_decreasing_matches_linear_scan(lengths, capacity):
    loads = []
    for length in sorted(lengths, reverse=True):
        if best_fit_load := max(
            (load for load in loads if load + length <= capacity), default=0
        ):
            loads.remove(best_fit_load)
        loads.append(best_fit_load + length)
    bins = best_fit_decreasing(lengths, capacity)
    assert sorted(item for items in bins for item in items) == [*range(len(lengths))]
    assert sorted(sum(lengths[item] for item in items) for items in bins) == sorted(
        loads
    )


def test_token_matrices_round_trip_edge_case_rows(spark, tmp_path, word_ids):
    layout = token_matrices.MatrixLayout(
        end_id=2, pad_id=7, capacity=128, window_tokens=5000
    )
    vocabulary = Vocabulary.read(plans.WORD_MODEL)
    output_dir = str(tmp_path)
    packed_df = token_matrices.pack_matrices(
        create_documents_df(spark, ROWS), vocabulary, layout
    )
    path = token_matrices.write_matrices(packed_df, output_dir)
    segments = token_matrices.explode_segments(
        token_matrices.read_matrices(spark, output_dir)
    ).collect()
    assert_all_tokens_preserved(segments, "<u2", word_ids)
    assert check_packing_and_get_padding_ratio(segments, 128) < 0.03 and {
        s.start % 128 for s in segments
    } == {0}

    for batch in pq.read_table(path).to_batches(100):
        matrices = (
            token_matrices.as_matrix(batch, name)
            for name in ("input_ids", "position_ids")
        )
        for input_ids, position_ids, boundaries in zip(
            *matrices, batch["cu_seqlens"].to_pylist(), strict=True
        ):
            expected_positions = [
                i for start, end in pairwise(boundaries) for i in range(end - start)
            ]
            assert position_ids.tolist() == expected_positions + [0] * (
                128 - len(expected_positions)
            )
            assert input_ids[len(expected_positions) :].tolist() == [7] * (
                128 - len(expected_positions)
            )

    empty_df = token_matrices.pack_matrices(
        create_documents_df(spark, []), vocabulary, layout
    )
    token_matrices.write_matrices(empty_df, output_dir)
    assert token_matrices.read_matrices(spark, output_dir).collect() == []


@pytest.mark.market
def test_packing_job_matches_reference_tokenizer_without_shuffle(
    spark, market_dir, word_ids
):
    expected_ids = {
        doc_id: np.array(word_ids(text), "<u4")
        for doc_id, text in read_table_rows(market_dir)
    }
    packed_df = plans.harmonic_packing(spark, market_dir)
    assert "Exchange" not in get_physical_plan(packed_df)
    pieces = packed_df.collect()
    for doc_id, start, length, checksum, doc_tokens, *_ in pieces:
        assert checksum == zlib.crc32(expected_ids[doc_id][start:][:length])
        assert doc_tokens == len(expected_ids[doc_id])
    assert sum(piece.length for piece in pieces) == sum(map(len, expected_ids.values()))
    assert check_packing_and_get_padding_ratio(pieces, 4096) < 0.02


@pytest.mark.market
def test_matrix_job_matches_reference_tokenizer(spark, market_dir, tmp_path):
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=get_tokenizer_path(plans.PIECE_MODEL)
    )
    expected_ids = {
        doc_id: np.uint16([*tokenizer.encode(text), 2])
        for doc_id, text in read_table_rows(market_dir)
    }
    segments = plans.token_matrices(spark, market_dir, str(tmp_path)).collect()
    assert all(
        s.ids_crc32 == zlib.crc32(expected_ids[s.doc_id][s.start :][: s.length])
        for s in segments
    )
    assert sum(segment.length for segment in segments) == sum(
        map(len, expected_ids.values())
    )
    assert check_packing_and_get_padding_ratio(segments, 4096) < 0.01
