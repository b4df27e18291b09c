"""Optimal one-to-one matching of entries from two sides within per-column tolerances.

Greedy nearest-neighbour matching can leave two entries unmatched that a chain of reassignments
would have matched, so this is a minimum-cost maximum matching. Three reductions avoid solving a
whole group at once. Entries with equal values are aggregated into one cell with a count. A grid
bucket join compares each cell only with its neighbours. Finally, each group is split into
connected components of neighbouring cells, which are solved independently on any task.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from creditloom.functions.columns import all_of
from creditloom.operators import transport
from creditloom.operators.graphs import connected_components
from creditloom.operators.joins import lookup_join
from creditloom.operators.rows import repeat_rows
from creditloom.runtime import materialize, get_shuffle_partitions

# Serialize the solver with the job, so the library need not be installed on executors.
cloudpickle.register_pickle_by_value(transport)

LEFT, RIGHT = "LEFT", "RIGHT"

_ROWS_PER_BATCH = 10_000


def match_within(
    entries: DataFrame, keys: Sequence[str], tolerances: Mapping[str, int]
) -> DataFrame:
    """Match as many LEFT and RIGHT entries as possible in each group, at minimum total cost.

    `entries` must be materialized, with no nulls in `keys` or in the integer columns named in
    `tolerances`. Each row needs a `side` and an `entry_no` that is consecutive within its group and
    side, ordered by those columns. Two entries can match if each column differs by at most its
    tolerance. The cost of a pair is the sum of the absolute differences.

    Adds `partner_no` and `pair_cost` (both null for unmatched entries), `group_pairs` and
    `group_cost`. A task holds one component at a time, with one row per pair of neighbouring cells.
    """
    if min(tolerances.values()) < 0:
        raise ValueError("a tolerance cannot be negative")
    routes = materialize(_build_candidate_routes(entries, keys, tolerances), "routes")
    flows = materialize(_solve_transport(routes, keys), "shipments")

    def build_match(side: str, entry_col: str, partner_col: str) -> Column:
        entry_no, partner_no = (
            F.col(name) + F.col("copy_no") - 1 for name in (entry_col, partner_col)
        )
        return F.struct(
            F.lit(side).alias("side"),
            entry_no.alias("entry_no"),
            partner_no.alias("partner_no"),
        )

    matches = F.array(
        build_match(LEFT, "left_no", "right_no"),
        build_match(RIGHT, "right_no", "left_no"),
    )
    partners = repeat_rows(flows, "pairs").select(*keys, F.inline(matches), "pair_cost")
    totals = flows.groupBy(*keys).agg(
        F.sum("pairs").alias("group_pairs"),
        F.sum(F.col("pairs") * F.col("pair_cost")).alias("group_cost"),
    )
    with_partners = entries.join(partners, [*keys, "side", "entry_no"], "left")
    with_totals = lookup_join(
        with_partners, totals, keys, ["side", "entry_no"], sample_from=entries
    )
    return with_totals.fillna(0, ["group_pairs", "group_cost"])


def _build_candidate_routes(
    entries: DataFrame, keys: Sequence[str], tolerances: Mapping[str, int]
) -> DataFrame:
    """Return the cell pairs within tolerance, identifying each cell by its lowest `entry_no`.

    The bucket width is the tolerance plus one, so the tolerances alone bound the cells per bucket.
    """
    cells = entries.groupBy(*keys, "side", *tolerances).agg(
        F.min("entry_no").cast("bigint").alias("no"), F.count("*").alias("entries")
    )

    def bucket_index(name: str, offset: int = 0) -> Column:
        return F.call_function("div", F.col(name) + offset, F.lit(tolerances[name] + 1))

    def select_side(side: str, rows: DataFrame) -> DataFrame:
        prefixed_cols = [
            F.col(c).alias(f"{side.lower()}_{c}")
            for c in ("no", "entries", *tolerances)
        ]
        return rows.where(F.col("side") == side).select(
            *keys, *bucket_cols, *prefixed_cols
        )

    bucket_cols = [f"_square_of_{name}" for name in tolerances]
    probe_cells = cells
    for bucket_col, (name, tolerance) in zip(bucket_cols, tolerances.items()):
        bucket_range = F.sequence(
            bucket_index(name, -tolerance), bucket_index(name, tolerance)
        )
        probe_cells = probe_cells.withColumn(bucket_col, F.explode(bucket_range))
    bucketed_cells = cells.withColumns(
        dict(zip(bucket_cols, map(bucket_index, tolerances)))
    )
    diffs = {
        name: F.abs(F.col(f"left_{name}") - F.col(f"right_{name}"))
        for name in tolerances
    }
    return (
        select_side(LEFT, probe_cells)
        .join(select_side(RIGHT, bucketed_cells), [*keys, *bucket_cols])
        .where(all_of(diff <= tolerances[name] for name, diff in diffs.items()))
        .withColumn("pair_cost", sum(diffs.values()).cast("bigint"))
        .select(
            *keys, "left_no", "right_no", "pair_cost", "left_entries", "right_entries"
        )
    )


def _solve_transport(routes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Solve each connected component and return the routes with positive flow.

    Each row matches `pairs` consecutive entries, starting at `left_no` and `right_no`.
    """
    endpoints = {"a": (LEFT, "left_no"), "b": (RIGHT, "right_no")}
    # A hash collision between cells is harmless: it only puts their components on the same task.
    edges = routes.withColumns(
        {
            name: F.xxhash64(*keys, F.lit(side), id_col)
            for name, (side, id_col) in endpoints.items()
        }
    )
    components = connected_components(edges).toDF("a", "knot")
    schema = (
        routes.drop("left_entries").withColumnRenamed("right_entries", "pairs").schema
    )
    arrow_schema = to_arrow_schema(schema)
    component_key = itemgetter("knot", *keys)

    def solve_component(component: list[dict]) -> Iterator[dict]:
        # Right cells use negative ids to keep them distinct from left cells.
        capacities = {route["left_no"]: route["left_entries"] for route in component}
        capacities |= {
            ~route["right_no"]: route["right_entries"] for route in component
        }
        arcs = [
            (route["left_no"], ~route["right_no"], route["pair_cost"])
            for route in component
        ]
        offsets = dict.fromkeys(capacities, 0)
        flows = transport.Transport(capacities, arcs).shipped
        for route, (left, right, _), pair_count in zip(component, arcs, flows):
            if pair_count:
                starts = {
                    "left_no": left + offsets[left],
                    "right_no": ~right + offsets[right],
                }
                yield route | starts | {"pairs": pair_count}
                offsets[left] += pair_count
                offsets[right] += pair_count

    def solve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        results = (
            row
            for _, group in groupby(rows, component_key)
            for row in solve_component(list(group))
        )
        for chunk in batched(results, _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(chunk), arrow_schema)

    return (
        edges.join(components, "a")
        .select("knot", *routes.columns)
        .repartition(get_shuffle_partitions(routes.sparkSession), "knot")
        .sortWithinPartitions("knot", *keys, "left_no", "right_no")
        .mapInArrow(solve_partition, schema)
    )
