"""Test suffix sorting against `sorted` and substring deduplication against brute force."""

import random
from itertools import groupby, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from creditloom.llm.corpus import read_table
from creditloom.llm.fragments import Fragments
from creditloom.llm.substring_dedup import remove_repeated_substrings
from creditloom.llm.suffix_sort import sort_suffixes
from tests.llm.plain_versions import remove_duplicate_substrings
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import rows_of, sample_folder

REPETITIVE_BYTES = st.lists(
    st.sampled_from(
        [b"a", b"\x00", b"\xff", b"ab" * 9, b"a" * 30, b"the same long passage "]
    ),
    max_size=30,
).map(b"".join)


@settings(max_examples=150, deadline=None)
@given(REPETITIVE_BYTES, st.integers(1, 60), st.integers(0, 100))
def test_sorts_each_suffix_bucket_to_given_depth(data, depth, split_index):
    starts = np.arange(max(len(data) - depth + 1, 0))
    bucket_bounds = np.array([0, min(split_index, len(starts)), len(starts)])
    order, run_bounds = sort_suffixes(
        np.frombuffer(data, np.uint8), starts, bucket_bounds, depth
    )

    def get_prefix(start):
        return data[start : start + depth]

    expected = [
        sorted(group)
        for start, end in pairwise(bucket_bounds)
        for _, group in groupby(sorted(range(start, end), key=get_prefix), get_prefix)
    ]
    assert [sorted(order[start:end]) for start, end in pairwise(run_bounds)] == expected


@settings(max_examples=100, deadline=None)
@given(st.lists(REPETITIVE_BYTES, min_size=1, max_size=5), st.integers(1, 60))
def test_fragments_cover_each_window_once_and_equal_windows_share_an_anchor(
    texts, length
):
    data = b"".join(texts)
    bounds = np.cumsum([0, *map(len, texts)])
    fragments = Fragments.cut(
        np.frombuffer(data, np.uint8), bounds, np.arange(len(texts)), length
    )
    actual, anchors = [], {}
    for first, windows, doc_id, anchor in zip(
        fragments.starts, fragments.windows, fragments.doc_ids, fragments.anchors
    ):
        for start in range(first, first + windows):
            actual.append((doc_id, start))
            assert anchors.setdefault(data[start : start + length], anchor) == anchor
    spans = enumerate(pairwise(bounds))
    assert actual == [
        (n, offset)
        for n, (first, end) in spans
        for offset in range(first, end - length + 1)
    ]


def test_removes_50_byte_duplicate_and_keeps_49_byte_duplicate(spark):
    passage = "".join(map(chr, range(65, 115)))
    texts = [
        f"0{passage}0",
        f"11{passage}1",
        f"2{passage[:49]}2",
        passage[:25],
        passage[25:],
    ]
    removed = rows_of(
        remove_repeated_substrings(documents(spark, texts)), "doc_id", "removed"
    )
    assert set(removed) == {(0, ()), (1, ((2, 52),)), (2, ()), (3, ()), (4, ())}


@pytest.mark.parametrize("options", [{}, {"block_bytes": 9000, "crowded_windows": 200}])
def test_matches_reference_on_edge_cases_and_shared_boilerplate(spark, options):
    rng = random.Random(1)
    boilerplate = prose(0, 14)
    texts = [f"{prose(n % 50, 9)} {boilerplate} {prose(n, 9)}" for n in range(150)]
    rows = make_edge_case_documents() + [
        (rng.randrange(10, 10**6), text) for text in texts
    ]
    actual_df = remove_repeated_substrings(
        with_conflicting_columns(documents(spark, rows)), **options
    )
    assert rows_of(actual_df) == remove_duplicate_substrings(rows, 50)


def test_matches_reference_with_custom_min_length(spark):
    sample_df = read_table(spark, sample_folder("sf0.001"), "documents")
    actual_df = remove_repeated_substrings(sample_df, min_length=17, block_bytes=50_000)
    assert rows_of(actual_df) == remove_duplicate_substrings(sample_df.collect(), 17)


def test_empty_corpus(spark):
    assert remove_repeated_substrings(documents(spark, [])).count() == 0
