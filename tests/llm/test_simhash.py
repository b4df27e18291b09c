"""Test SimHash grouping against a brute-force pairwise comparison."""

import random
from collections import Counter

import pytest

from creditloom.llm import simhash
from creditloom.llm.simhash import (
    drop_near_duplicates,
    build_similarity_edges,
    find_near_duplicate_groups,
)
from tests.llm.plain_versions import (
    find_hamming_pairs,
    connected_components,
    simhash_groups,
)
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import NO_BROADCAST, make_df, rows_of, settings


def signed(value):
    return value - 2**64 * (value >> 63)


@pytest.mark.parametrize("distance, tile_size", [(1, 256), (4, 256), (4, 5), (7, 20)])
def test_connected_components_match_brute_force(
    spark, monkeypatch, distance, tile_size
):
    monkeypatch.setattr(simhash, "PAIRS_AT_ONCE", 500)
    monkeypatch.setattr(simhash, "LINKS_AT_ONCE", 100)
    rng = random.Random(distance)

    def flip_bits(value, count, bits=range(64)):
        return value ^ sum(1 << bit for bit in rng.sample(bits, count))

    values = {0, 2**63, 2**64 - 1}
    for _ in range(250):
        value = rng.getrandbits(64)
        values |= {
            value,
            flip_bits(value, rng.choice([distance, distance, distance + 1])),
        }
    # Add a dense cluster, then values that (nearly) match on every third bit but vary elsewhere.
    values |= {flip_bits(12345, rng.randrange(6)) for _ in range(150)}
    free_bits = [bit for bit in range(64) if bit % 3]
    values |= {flip_bits(rng.choice([0, 1, 8]), 6, free_bits[:22]) for _ in range(150)}

    values = list(map(signed, values))
    fingerprints_df = make_df(spark, "fingerprint bigint", zip(values * 2))
    edges = build_similarity_edges(fingerprints_df, distance, tile_size).collect()
    assert connected_components(values, edges) == connected_components(
        values, find_hamming_pairs(values, distance)
    )


def test_deduplicates_edge_cases_and_many_near_duplicates(spark):
    text = prose(0, 150)
    rows = make_edge_case_documents() + [
        (n, f"{text} {prose(n % 60, 3)}") for n in range(10, 200)
    ]
    rows += [(200, "One  two\tTHREE"), (201, "one two three"), (202, "É"), (203, "é")]
    corpus_df = with_conflicting_columns(documents(spark, rows))
    expected = simhash_groups(rows)
    with settings(spark, NO_BROADCAST):
        actual = rows_of(
            find_near_duplicate_groups(corpus_df),
            "doc_id",
            "fingerprint",
            "component_id",
        )
    assert actual == Counter(
        (doc_id, signed(value), component_id)
        for doc_id, value, component_id in expected
    )

    deduped_df = drop_near_duplicates(corpus_df)
    assert deduped_df.columns == corpus_df.columns
    representatives = {
        row[:2]
        for row, (doc_id, _, component_id) in zip(rows, expected)
        if doc_id == component_id
    }
    assert rows_of(deduped_df, "doc_id", "text") == Counter(representatives)


def test_empty_corpus(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0
