"""Test tolerance-based matching against a brute-force reference implementation."""

import random
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from creditloom.operators import transport
from creditloom.operators.transport import Transport
from creditloom.plans.reconcile import queries
from creditloom.plans.reconcile.breaks import match_within_tolerance
from tests import support
from tests.support import (
    NO_BROADCAST,
    assert_rows,
    connect_duckdb,
    sample_folder,
    table,
)

UNMATCHED_ROWS_SQL = """
    SELECT customer_id, product, side, row_number() OVER (
               PARTITION BY customer_id, product, side
               ORDER BY biz_date, amount, application_id NULLS LAST),
           application_id, biz_date, amount
    FROM (SELECT *, 'LEFT' AS side FROM ledger_left ANTI JOIN ledger_right USING (application_id)
          UNION ALL BY NAME
          SELECT *, 'RIGHT' AS side FROM ledger_right ANTI JOIN ledger_left USING (application_id))
    WHERE COLUMNS('customer_id|product|biz_date|amount') IS NOT NULL"""


def brute_force_matching(left_entries, right_entries, cost_fn):
    """Return the size and cost of a minimum-cost maximum matching by exhaustive search."""

    @cache
    def search(left_idx, used_right):
        if left_idx == len(left_entries):
            return 0, 0
        options = [search(left_idx + 1, used_right)]
        for right_idx, right in enumerate(right_entries):
            if (
                right_idx not in used_right
                and (cost := cost_fn(left_entries[left_idx], right)) is not None
            ):
                pair_count, total_cost = search(left_idx + 1, used_right | {right_idx})
                options.append((pair_count + 1, total_cost + cost))
        return min(options, key=lambda option: (-option[0], option[1]))

    return search(0, frozenset())


def assert_optimal_matching(rows, max_days=1, max_cents=1):
    def match_cost(a, b):
        diffs = abs((a.biz_date - b.biz_date).days), abs(a.amount - b.amount) * 100
        return sum(diffs) if diffs[0] <= max_days and diffs[1] <= max_cents else None

    groups = defaultdict(lambda: {"LEFT": {}, "RIGHT": {}})
    for row in rows:
        groups[row.customer_id, row.product][row.side][row.entry_no] = row
    for left_entries, right_entries in (sides.values() for sides in groups.values()):
        expected = brute_force_matching(
            list(left_entries.values()), list(right_entries.values()), match_cost
        )
        for side, other_side in (
            (left_entries, right_entries),
            (right_entries, left_entries),
        ):
            matched = [row for row in side.values() if row.partner_no]
            assert (len(matched), sum(row.pair_cost for row in matched)) == expected
            assert all(
                (row.group_pairs, row.group_cost) == expected for row in side.values()
            )
            for row in matched:
                partner = other_side[row.partner_no]
                assert (partner.partner_no, row.pair_cost) == (
                    row.entry_no,
                    match_cost(row, partner),
                )


def ledgers(spark, *sides):
    """Build the left and right ledgers from (customer, day of March, cents) tuples, without IDs."""
    return [
        table(
            spark,
            name,
            [
                dict(
                    customer_id=customer,
                    biz_date=date(2024, 3, day),
                    amount=Decimal(cents) / 100,
                )
                for customer, day, cents in rows
            ],
            product="A",
            posted_at="2024-04-01",
        )
        for name, rows in zip(("ledger_left", "ledger_right"), sides)
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.integers(1, 2), min_size=9, max_size=9),
    st.dictionaries(st.tuples(st.integers(0, 4), st.integers(5, 8)), st.integers(0, 6)),
)
def test_transport_solver_matches_brute_force(capacities, costs):
    edges = [(*endpoints, cost) for endpoints, cost in costs.items()]
    flows = Transport(dict(enumerate(capacities)), edges).shipped
    for node, capacity in enumerate(capacities):
        assert (
            sum(flow for endpoints, flow in zip(costs, flows) if node in endpoints)
            <= capacity
        )
    unit_nodes = [
        node for node, capacity in enumerate(capacities) for _ in range(capacity)
    ]
    left_nodes = [node for node in unit_nodes if node < 5]
    right_nodes = [node for node in unit_nodes if node >= 5]
    total_cost = sum(cost * flow for cost, flow in zip(costs.values(), flows))
    assert (sum(flows), total_cost) == brute_force_matching(
        left_nodes, right_nodes, lambda *endpoints: costs.get(endpoints)
    )


def test_transport_solver_finds_long_augmenting_path():
    edges = [
        (n, ~(n - offset), offset)
        for n in range(20_000)
        for offset in (0, -1)
        if n - offset
    ]
    edges = [(left, right, abs(offset)) for left, right, offset in edges]
    capacities = dict.fromkeys((node for edge in edges for node in edge[:2]), 1)
    assert Transport(capacities, edges).shipped == [cost for _, _, cost in edges]


def test_matching_prefers_more_pairs_over_nearest_match(spark):
    left = [(1, 1, 100), (1, 2, 100), (1, 9, 100)]
    right = [(1, 2, 100), (1, 3, 101)]
    matched_df = match_within_tolerance(*ledgers(spark, left, right))
    assert_rows(
        matched_df.select(
            "side", "entry_no", "partner_no", "pair_cost", "group_pairs", "group_cost"
        ),
        [
            ("LEFT", 1, 1, 1, 2, 3),
            ("LEFT", 2, 2, 2, 2, 3),
            ("LEFT", 3, None, None, 2, 3),
            ("RIGHT", 1, 1, 1, 2, 3),
            ("RIGHT", 2, 2, 2, 2, 3),
        ],
    )


@pytest.mark.parametrize("days, cents", [(1, 1), (0, 3)])
def test_matching_is_optimal_for_dense_groups_with_mixed_sign_amounts(
    spark, days, cents
):
    rng = random.Random(days)
    sides = [
        [
            (rng.randrange(150), rng.randint(1, 3), rng.randint(-4, 4))
            for _ in range(750)
        ]
        for _ in range(2)
    ]
    with support.settings(spark, NO_BROADCAST):
        rows = match_within_tolerance(
            *ledgers(spark, *sides), days, Decimal(cents) / 100
        ).collect()
    assert len(rows) == 1500
    assert_optimal_matching(rows, days, cents)


def test_skewed_customer_is_split_into_small_connected_components(spark, monkeypatch):
    def solve_with_edge_limit(capacities, edges):
        if len(edges) > 4:
            raise MemoryError(f"a knot of {len(edges)} routes")
        return Transport(capacities, edges)

    monkeypatch.setattr(transport, "Transport", solve_with_edge_limit)
    left = [(7, day, 10 * n) for n in range(1500) for day in (1, 2)] + [
        (7, 20, 5)
    ] * 3000
    right = [(7, day + 1, cents) for _, day, cents in left[:-10]]
    matched_df = match_within_tolerance(*ledgers(spark, left, right))
    totals_df = matched_df.groupBy("pair_cost", "group_pairs", "group_cost").count()
    assert_rows(totals_df, [(1, 5990, 5990, 11_980), (None, 5990, 5990, 10)])


def test_matching_is_optimal_on_sample_ledgers(spark):
    folder = sample_folder("sf0.1")
    rows = queries.tolerant_matching(spark, folder).collect()
    with connect_duckdb(folder) as connection:
        assert Counter(row[:7] for row in rows) == Counter(
            connection.sql(UNMATCHED_ROWS_SQL).fetchall()
        )
    assert any(row.partner_no for row in rows)
    group_sizes = Counter(row[:2] for row in rows)
    assert_optimal_matching([row for row in rows if group_sizes[row[:2]] <= 24])
