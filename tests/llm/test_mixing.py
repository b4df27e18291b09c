"""Tests for cube method invariants, hand-computed source targets and end-to-end mixing."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from creditloom.llm import cube, mixing
from creditloom.llm.recipe import sample_source_mix
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.support import NO_BROADCAST, assert_rows, make_df, physical_plan, rows_of
from tests.support import settings as session_settings

SIZED = "source string, size bigint"
WEIGHTS = "source string, weight double"


@settings(max_examples=100, deadline=None)
@given(
    st.lists(
        st.tuples(st.floats(0, 1), st.integers(0, 3) | st.integers(0, 10**5)),
        max_size=80,
    )
)
def test_flight_phase_preserves_totals_and_landing_phase_resolves_remaining_units(
    units,
):
    probs, sizes = np.array(units).reshape(-1, 2).T
    rng = np.random.default_rng(0)
    flight_probs = cube.run_flight_phase(probs, sizes, rng)
    assert len(cube.find_undecided_indices(flight_probs)) <= cube.MAX_LANDING_UNITS
    assert (flight_probs.sum(), flight_probs @ sizes) == pytest.approx(
        (probs.sum(), probs @ sizes), abs=1e-4
    )
    selected = cube.land(flight_probs, sizes, rng)
    assert set(selected) <= {0, 1} and abs(selected.sum() - probs.sum()) <= 1.001
    assert abs((selected - probs) @ sizes) <= sizes.max(initial=0) + 1e-4


def test_flight_phase_preserves_inclusion_probabilities():
    rng = np.random.default_rng(1)
    probs = np.linspace(0.05, 0.95, 40)
    sizes = rng.lognormal(5, 1, 40)
    mean = np.mean(
        [cube.run_flight_phase(probs, sizes, rng) for _ in range(1000)], axis=0
    )
    assert mean == pytest.approx(probs, abs=0.06)


@pytest.mark.parametrize(
    "n_units, spread", [(8, 0.3), (60, 1.0)], ids=["few", "heavy-tailed"]
)
def test_draws_are_balanced_and_preserve_inclusion_probabilities(n_units, spread):
    rng = np.random.default_rng(3)
    probs = np.full(n_units, 0.37)
    sizes = rng.lognormal(5, spread, n_units).round()
    draws = np.array([cube.draw(probs, sizes, rng) for _ in range(600)])
    assert draws.mean(axis=0) == pytest.approx(probs, abs=0.07)
    assert abs((draws - probs).sum(axis=1)).max() < 1
    assert np.median(abs((draws - probs) @ sizes)) < sizes.mean() / 10


@pytest.mark.parametrize("chance", [0.1, 0.5, 0.9])
def test_count_and_total_size_stay_balanced_with_an_outlier(chance):
    rng = np.random.default_rng(4)
    sizes = rng.lognormal(5, 1, 200).round()
    sizes[0] = sizes.sum() // 4
    deviations = (
        np.array([cube.draw(np.full(200, chance), sizes, rng) for _ in range(20)])
        - chance
    )
    assert abs(deviations.sum(axis=1)).max() <= 1.001
    assert abs(deviations @ sizes).max() < sizes.mean()


@pytest.mark.parametrize("chance", [0.1, 0.5, 0.9])
def test_total_size_stays_balanced_when_one_unit_is_a_third_of_it(chance):
    rng = np.random.default_rng(2)
    sizes = rng.integers(1, 400, 50)
    sizes[0] = sizes.sum() // 2
    for _ in range(20):
        selected = cube.draw(np.full(50, chance), sizes, rng)
        assert set(selected) == {0, 1}
        assert selected @ sizes == pytest.approx(
            chance * sizes.sum(), abs=sizes.mean() / 2
        )


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    names = [
        "",
        "B",
        "a",
        *(f"s{number:03d}" for number in range(300)),
        "￿",
        "😀",
        None,
    ]
    doc_sizes = make_df(spark, SIZED, [(name, 1) for name in reversed(names * 2)])
    assert_rows(
        mixing.assign_cyclic_weights(doc_sizes, (5, 2, 1)),
        zip(names, [5.0, 2.0, 1.0] * 102),
    )


def test_excess_from_capped_sources_is_redistributed_iteratively(spark):
    doc_sizes = make_df(
        spark, SIZED, [("a", 10), ("b", 100), ("c", 800), (None, 90), ("empty", 0)]
    )
    weights = [("a", 5), ("b", 2), ("c", 3), (None, 1), ("empty", 1), ("absent", 9)]
    assert_rows(
        mixing.compute_source_targets(doc_sizes, make_df(spark, WEIGHTS, weights)),
        [
            ("a", 10, 30),
            ("b", 100, 300),
            ("c", 800, 502.5),
            (None, 90, 167.5),
            ("empty", 0, 0),
        ],
    )


def test_multi_block_source_meets_size_and_count_targets_regardless_of_partitioning(
    spark,
):
    rng = random.Random(0)
    sources = rng.choices(["hot", "mid", "small", None], [70, 20, 3, 7], k=3000)
    rows = [
        (n, "", "en", name, int(rng.lognormvariate(5, 1)))
        for n, name in enumerate(sources)
    ]
    doc_sizes = mixing.measure_sizes(documents(spark, rows), F.col("n_chars"))
    targets = mixing.compute_source_targets(
        doc_sizes, mixing.assign_cyclic_weights(doc_sizes, (1,))
    )
    draws = rows_of(mixing.sample_mix(doc_sizes, targets, block_rows=200))
    assert draws == rows_of(
        mixing.sample_mix(doc_sizes.repartition(7), targets, block_rows=200)
    )

    by_source = defaultdict(list)
    for _, _, size, source_size, target, copies in draws.elements():
        by_source[source_size, target].append((size, copies))
    assert sum(map(len, by_source.values())) == 3000
    for (source_size, target), source_draws in by_source.items():
        sizes, copies = np.array(source_draws).T
        assert abs(copies - target / source_size).max() < 1 and copies.max() <= 3
        assert copies @ sizes == pytest.approx(target, abs=20)
        assert copies.sum() == pytest.approx(
            len(copies) * target / source_size, abs=1.001
        )


def test_edge_case_rows_are_replicated_by_sampled_copy_count(spark):
    corpus = with_conflicting_columns(documents(spark, make_edge_case_documents()))
    draws = sample_source_mix(corpus)
    expected = Counter()
    for row in (draw_rows := draws.collect()):
        expected[row.key.doc_id, row.source] += row.copies
    assert len(draw_rows) == len(make_edge_case_documents())
    targets = {row.source: row.target for row in draw_rows}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in draw_rows))
    mixed = mixing.apply_mix(corpus, draws)
    assert (
        mixed.columns == corpus.columns
        and rows_of(mixed, "doc_id", "source") == expected
    )
    with session_settings(spark, NO_BROADCAST):
        plan = physical_plan(mixing.apply_mix(corpus, draws))
    assert (
        len(
            re.findall(
                r"Exchange\nInput .*(row|first|valueWithExtremumOrdering)#", plan
            )
        )
        == 1
    )


@pytest.mark.parametrize("step", [1, -1])
def test_sampling_is_order_independent_for_rows_differing_only_in_source_or_language(
    spark, step
):
    rows = [(1, "same", "en", "a"), (1, "same", "de", "a"), (1, "same", "en", "b")]
    corpus = documents(spark, rows[::step]).coalesce(1)
    doc_sizes = mixing.measure_sizes(corpus)
    targets = mixing.compute_source_targets(
        doc_sizes, make_df(spark, WEIGHTS, [("a", 2), ("b", 1)])
    )
    mixed = mixing.apply_mix(corpus, mixing.sample_mix(doc_sizes, targets))
    assert_rows(mixed.select("lang", "source"), [("de", "a"), ("de", "a"), ("en", "b")])


def test_empty_input(spark):
    assert sample_source_mix(documents(spark, [])).count() == 0
