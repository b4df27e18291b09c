"""Bin packing of pieces into sequences: greedy pairing of large pieces, then best-fit decreasing.

A sequence holds at most two pieces longer than a third of its capacity, so these are paired first,
each with the longest partner that fits. The rest are placed in descending length order into the
sequence with the least sufficient free space, or into a new sequence if none has room.

Pieces of equal length are interchangeable, so planning needs only a length histogram, which has at
most `capacity` entries regardless of corpus size. Spark then ranks the pieces within each length
and joins them to the plan. The result matches a single global run of the algorithm.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.operators.joins import lookup_join
from creditloom.operators.sequences import look_back, total
from creditloom.runtime import materialize

PIECE_KEY = ("doc_id", "piece")


class Placement(NamedTuple):
    """Assigns pieces of one `length`, starting at `first_rank`, to consecutive sequences starting
    at `first_sequence`. Each gets `per_sequence` pieces after its `filled` existing tokens.
    """

    length: int
    first_rank: int
    first_sequence: int
    per_sequence: int
    filled: int


class _SequenceRange(NamedTuple):
    """`count` consecutive sequences starting at `first`, each with room for `gap` more tokens."""

    gap: int
    first: int
    count: int


class PackingPlan:
    """Computes the `placements` and required `n_sequences` from a histogram of piece lengths."""

    def __init__(self, length_counts: Mapping[int, int], capacity: int):
        if any(
            length is None or not 1 <= length <= capacity for length in length_counts
        ):
            raise ValueError(f"every piece needs a length from 1 to {capacity}")
        self.placements: list[Placement] = []
        self.n_sequences = 0
        self._capacity = capacity
        self._counts = length_counts
        self._waiting = dict(length_counts)
        self._open: list[_SequenceRange] = []
        self._match_large(
            sorted(length for length in length_counts if 3 * length > capacity)
        )
        for length in sorted(length_counts, reverse=True):
            self._fit_best(length)

    def _match_large(self, lengths: list[int]) -> None:
        remaining = self._waiting
        while lengths := [length for length in lengths if remaining[length]]:
            longest = lengths[-1]
            candidates = lengths[: bisect_right(lengths, self._capacity - longest)]
            if candidates[-1:] == [longest] and remaining[longest] > 1:
                insort(
                    self._open,
                    self._put(longest, 2, self._new(remaining[longest] // 2)),
                )
            elif partners := [
                length for length in candidates[-2:] if length != longest
            ]:
                sequences = self._new(min(remaining[longest], remaining[partners[-1]]))
                insort(
                    self._open,
                    self._put(partners[-1], 1, self._put(longest, 1, sequences)),
                )
            else:
                insort(self._open, self._put(longest, 1, self._new(remaining[longest])))

    def _fit_best(self, length: int) -> None:
        """Place pieces by best fit, in bulk: a sequence stays the best fit until no more fit."""
        while remaining := self._waiting[length]:
            best_idx = bisect_left(self._open, (length,))
            if best_idx < len(self._open):
                gap, first, count = self._open.pop(best_idx)
            else:
                gap, first, count = self._new(
                    -(-remaining // (self._capacity // length))
                )
            per_sequence = min(gap // length, remaining)
            n_used = min(count, remaining // per_sequence)
            insort(
                self._open,
                self._put(length, per_sequence, _SequenceRange(gap, first, n_used)),
            )
            if n_used < count:
                insort(self._open, _SequenceRange(gap, first + n_used, count - n_used))

    def _new(self, count: int) -> _SequenceRange:
        self.n_sequences += count
        return _SequenceRange(self._capacity, self.n_sequences - count, count)

    def _put(
        self, length: int, per_sequence: int, target: _SequenceRange
    ) -> _SequenceRange:
        rank = self._counts[length] - self._waiting[length]
        self.placements.append(
            Placement(
                length, rank, target.first, per_sequence, self._capacity - target.gap
            )
        )
        self._waiting[length] -= per_sequence * target.count
        return target._replace(gap=target.gap - per_sequence * length)


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, key_cols: Sequence[str] = PIECE_KEY
) -> DataFrame:
    """Assign each piece (`doc_id`, `piece`, `length`) a `sequence_id` and an `offset` within it.

    Sequence ids start at 0, and pieces within a sequence are contiguous. Pieces of equal length
    are ordered by a hash of `key_cols`, which is deterministic and spreads adjacent documents
    across sequences. The input is materialized to shared storage once, so drop unneeded columns
    first.

    Duplicate rows and null ids are packed like any other piece. Raises ValueError if a length is
    null or outside 1 to `capacity`. Existing output columns are overwritten and all others pass
    through. Empty input returns an empty result.
    """
    pieces = pieces.drop("sequence_id", "offset")
    wrapped = pieces.select(
        F.col("length").cast("bigint"),
        F.xxhash64(*key_cols).alias("lot"),
        F.struct("*").alias("row"),
    )
    materialized = materialize(wrapped, "pieces")
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    plan = PackingPlan(
        dict(materialized.groupBy(valid_length).count().collect()), capacity
    )

    schema = pa.schema([(name, pa.int64()) for name in Placement._fields])
    table = pa.Table.from_pylist(
        [placement._asdict() for placement in plan.placements], schema
    )
    plan_by_length = (
        pieces.sparkSession.createDataFrame(table)
        .groupBy("length")
        .agg(F.collect_list(F.struct(*Placement._fields[1:])).alias("placements"))
    )
    ranked = look_back(
        materialized, ["length"], ["lot"], {"rank": total(F.lit(1))}
    ).fillna(0, "rank")
    joined = lookup_join(
        ranked,
        materialize(plan_by_length, "plan"),
        ["length"],
        spread_by=["rank"],
        sample_from=materialized,
    )
    candidates = F.filter("placements", lambda p: p.first_rank <= F.col("rank"))
    local_rank = F.col("rank") - F.col("place.first_rank")
    assigned = F.col("place")
    sequence_idx = F.call_function("div", local_rank, assigned.per_sequence)
    return joined.withColumn("place", F.array_max(candidates)).select(
        "row.*",
        (assigned.first_sequence + sequence_idx).alias("sequence_id"),
        (assigned.filled + local_rank % assigned.per_sequence * F.col("length")).alias(
            "offset"
        ),
    )


def assemble_sequences(
    packed: DataFrame, key_cols: Sequence[str] = PIECE_KEY
) -> DataFrame:
    """Return one row per `sequence_id` with its concatenated token `ids` and `pieces` metadata.

    `pieces` holds the `offset`, `length` and `key_cols` of each piece, for attention masks.
    """
    pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", *key_cols, "ids"))
    )
    return packed.groupBy("sequence_id").agg(
        F.aggregate(pieces.ids, F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.transform(pieces, lambda piece: piece.dropFields("ids")).alias("pieces"),
    )
