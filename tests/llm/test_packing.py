"""Tests for tokenization against the underlying tokenizer, and packing against a sequential reference."""

import math
import os
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from creditloom.llm.packing import PackingPlan, assemble_sequences, pack_pieces
from creditloom.llm.recipe import build_training_sequences
from creditloom.llm.tokens import (
    WordwiseEncoder,
    default_tokenizer_file,
    tokenize_into_pieces,
)
from tests.llm.plain_versions import get_sequence_sizes, pack_sequentially, token_pieces
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.support import make_df, rows_of

PIECE_SCHEMA = "doc_id bigint, piece int, length bigint"

TEXT_FRAGMENTS = [
    *" \n\t\xa0\u3000\ufeff'.!$|a×1中。",
    "  ",
    "'s",
    "Zé",
    "a\nb",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3)).map("".join)


@cache
def encoder_and_tokenizer(name):
    definition = (Path(os.environ["TOKENIZER_DIR"]) / name).read_text(encoding="utf-8")
    return WordwiseEncoder(definition), Tokenizer.from_str(definition)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(max_examples=200, deadline=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=4))
def test_wordwise_encoding_matches_full_text_encoding(name, texts):
    encoder, tokenizer = encoder_and_tokenizer(name)
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@settings(max_examples=300, deadline=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 12)))
def test_packing_plan_matches_sequential_packing(counts):
    plan = PackingPlan(counts, 30)
    positions = []
    for length, count in counts.items():
        for rank in range(count):
            placement = max(
                p
                for p in plan.placements
                if p.length == length and p.first_rank <= rank
            )
            sequence, slot = divmod(rank - placement.first_rank, placement.per_sequence)
            positions.append(
                (
                    placement.first_sequence + sequence,
                    placement.filled + slot * length,
                    length,
                )
            )
    assert get_sequence_sizes(positions) == pack_sequentially(
        list(Counter(counts).elements()), 30
    )
    assert plan.n_sequences == len(get_sequence_sizes(positions))


def test_edge_case_documents_round_trip_through_packed_sequences(spark):
    rows = make_edge_case_documents()
    corpus = with_conflicting_columns(documents(spark, rows))
    pieces = tokenize_into_pieces(corpus, default_tokenizer_file(), capacity=500)
    actual = Counter()
    for sequence in assemble_sequences(
        pack_pieces(with_conflicting_columns(pieces), 500)
    ).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(ids) <= 500
        for offset, length, doc_id, piece in sequence.pieces:
            actual[doc_id, piece, tuple(ids[offset : offset + length])] += 1

    _, tokenizer = encoder_and_tokenizer("byte_bpe_50k.json")
    expected = token_pieces(rows, tokenizer, 500)
    assert actual == Counter((doc_id, piece, ids) for doc_id, piece, _, ids in expected)


def test_packing_with_skewed_piece_lengths(spark):
    lengths = [7] * 3000 + [1 + number * 37 % 100 for number in range(1500)]
    rows = [(number // 2, 0, length) for number, length in enumerate(lengths)]
    packed = pack_pieces(make_df(spark, PIECE_SCHEMA, rows), capacity=100)
    sizes = get_sequence_sizes(
        rows_of(packed, "sequence_id", "offset", "length").elements()
    )
    assert sizes == pack_sequentially(lengths, 100)
    assert len(sizes) <= 1.01 * math.ceil(sum(lengths) / 100)


@pytest.mark.parametrize("length", [None, 101])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="length from 1 to 100"):
        pack_pieces(make_df(spark, PIECE_SCHEMA, [(1, 0, length)]), capacity=100)


def test_empty_input(spark):
    assert build_training_sequences(documents(spark, [])).count() == 0
