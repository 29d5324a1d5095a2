"""Tests that sequence packing round-trips to the token IDs produced by tokenizing each full text."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from playtrail.llm.packing import assemble_sequences, pack_documents
from playtrail.llm.packing_plan import (
    find_exact_fit_combinations,
    non_negative_least_squares,
    plan_slots,
)
from playtrail.llm.queries import default_tokenizer_file, packed_pieces
from playtrail.llm.tokens import CachingEncoder
from tests.builders import collect_sorted_rows
from tests.llm.corpora import make_docs_df, generate_text, with_conflicting_columns

_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0  　'sé.9à語\x00",
    "  ",
    "'ll",
    "the",
    "<|endoftext|>",
    "\U0001f600",
]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request) -> tuple[CachingEncoder, Tokenizer]:
    tokenizer_json = (
        Path(default_tokenizer_file())
        .with_name(request.param)
        .read_text(encoding="utf-8")
    )
    return CachingEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(_FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_packed_pieces_cover_each_token_once_and_fill_sequences(
    spark, sample_folder, documents, ids_of
):
    expected = {row.doc_id: ids_of(row.text) for row in documents.collect()}
    pieces = packed_pieces(spark, sample_folder).collect()
    doc_offsets = Counter()
    sequence_lengths = Counter()
    for piece in sorted(pieces):
        ids = expected[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (doc_offsets[piece.doc_id], len(ids))
        assert piece.ids_crc32 == zlib.crc32(
            np.array(ids[piece.start :][: piece.length], "<u4").tobytes()
        )
        doc_offsets[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id] and piece.length > 0
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in expected.items()}
    assert {
        sequence_lengths[sequence_id]
        for sequence_id in range(len(sequence_lengths) - 1)
    } == {1024}
    extra_splits = len(pieces) - sum(-(len(ids) // -1024) for ids in expected.values())
    assert extra_splits < len(sequence_lengths) / 4


def test_edge_case_rows_round_trip_regardless_of_partitioning(spark, ids_of):
    rng = random.Random(1)
    docs = [(doc_id, generate_text(rng, rng.randint(1, 12))) for doc_id in range(200)]
    docs += [
        (200, None),
        (201, ""),
        (None, "no id"),
        (202, generate_text(rng, 5000)),
        docs[0],
        docs[0],
    ]
    docs_df = with_conflicting_columns(
        make_docs_df(spark, docs), "length", "ids", "rank"
    )
    pieces_df = pack_documents(docs_df, default_tokenizer_file(), window=48)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(pieces_df, 48).collect()
    }
    assert all(
        len(ids) == 48 or len(ids).bit_count() == 1 for ids in sequences.values()
    )
    actual = Counter(
        (piece.doc_id, piece.start + index, token)
        for piece in pieces_df.collect()
        for index, token in enumerate(
            sequences[piece.sequence_id][piece.offset :][: piece.length].tolist()
        )
    )
    assert actual == Counter(
        (doc_id, *token) for doc_id, text in docs for token in enumerate(ids_of(text))
    )
    assert collect_sorted_rows(
        pack_documents(docs_df.repartition(3), default_tokenizer_file(), window=48)
    ) == collect_sorted_rows(pieces_df)


def test_empty_input_returns_no_pieces(spark):
    assert (
        pack_documents(make_docs_df(spark, []), default_tokenizer_file()).collect()
        == []
    )


@pytest.mark.parametrize("seed", range(5))
def test_nnls_solution_satisfies_kkt_conditions(seed):
    target = np.append(0, np.random.default_rng(seed).integers(0, 30, 40) ** 2).astype(
        float
    )
    combinations = find_exact_fit_combinations(target > 0)
    matrix = np.array([np.bincount(row, minlength=41)[1:] for row in combinations]).T
    selected, coefficients = non_negative_least_squares(combinations, target, 0)
    gradient = matrix.T @ (target[1:] - matrix[:, selected] @ coefficients)
    assert set(combinations.sum(axis=1)) == {40}
    assert (
        coefficients.min() >= 0
        and gradient.max() < 1e-3
        and np.abs(gradient[selected]).max() < 1e-6
    )


def test_perfectly_packable_histogram_rarely_needs_greedy_fallback():
    rng = random.Random(2)
    histogram = defaultdict(int)
    for _ in range(300):
        first_split, second_split = sorted(rng.sample(range(1, 128), 2))
        for length in (first_split, second_split - first_split, 128 - second_split):
            histogram[length] += 10**9
    greedy_slots = [slot for slot in plan_slots(histogram, 128) if slot.stride != 128]
    assert sum(slot.end_rank - slot.first_rank for slot in greedy_slots) < 1e-5 * sum(
        histogram.values()
    )
