"""The scope of a job run: business dates and products, or an arrival time range."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.columns import all_of
from creditloom.functions.dates import timestamp_ntz_literal


@dataclass(frozen=True)
class Scope:
    """The dates and products that a run processes. None means no restriction.

    Jobs never read the system clock, so reruns and backfills with the same scope are
    deterministic. Records with a null date are included in every run so they are not missed.
    """

    days: Sequence[date] | None = None
    products: Sequence[str] | None = None

    def __post_init__(self) -> None:
        if isinstance(self.products, str):
            raise TypeError("products must be a list of names")
        if any(type(day) is not date for day in self.days or ()):
            raise TypeError("days must be dates, not times or text")
        for name in ("days", "products"):
            if getattr(self, name) is not None:
                object.__setattr__(self, name, tuple(sorted(set(getattr(self, name)))))

    @classmethod
    def between(
        cls, start: date, end: date, products: Sequence[str] | None = None
    ) -> Scope:
        """Create a scope covering every calendar day from `start` to `end`, inclusive."""
        return cls(
            [start + timedelta(n) for n in range((end - start).days + 1)], products
        )

    @property
    def is_everything(self) -> bool:
        """Whether the scope has no date or product filter."""
        return self.days is None and self.products is None

    def covers(self, date_col: str) -> Column:
        """Return the predicate for in-scope rows, using untransformed columns to allow pushdown."""
        condition = F.lit(True)
        if self.days is not None:
            condition &= (
                F.col(date_col).isin(list(self.days)) | F.col(date_col).isNull()
            )
        if self.products is not None:
            condition &= F.col("product").isin(list(self.products))
        return condition

    def select(self, rows: DataFrame, date_col: str) -> DataFrame:
        """Filter `rows` to this scope using `date_col` and the `product` column."""
        return rows if self.is_everything else rows.filter(self.covers(date_col))

    def including(self, rows: DataFrame, date_col: str) -> Scope:
        """Return the smallest scope that covers both this scope and `rows`."""
        if self.is_everything:
            return self
        days, products, has_null_product = rows.agg(
            F.collect_set(date_col),
            F.collect_set("product"),
            F.max(F.col("product").isNull()),
        ).first()
        return self | Scope(days, None if has_null_product else products)

    def __or__(self, other: Scope) -> Scope:
        """Return the smallest scope that covers both scopes."""
        pairs = ((self.days, other.days), (self.products, other.products))
        return Scope(
            *(None if None in pair else [*pair[0], *pair[1]] for pair in pairs)
        )

    def to_json(self) -> str:
        """Serialize the scope to JSON."""
        return json.dumps([self.days, self.products], default=date.isoformat)

    @classmethod
    def from_json(cls, json_str: str) -> Scope:
        """Deserialize a scope from the output of `to_json`."""
        days, products = json.loads(json_str)
        return cls(days and [date.fromisoformat(day) for day in days], products)

    def may_join(self, scoped_df: DataFrame, join_key: str) -> Column:
        """Return a predicate limiting a related table to the `join_key` range of `scoped_df`.

        No row that could match is dropped. Since IDs mostly increase over time, a run covering a
        few days can skip most files of the related table instead of shuffling its full history.
        """
        if self.days is None:
            return F.lit(True)
        min_key, max_key = scoped_df.agg(F.min(join_key), F.max(join_key)).first()
        return F.col(join_key).between(F.lit(min_key), F.lit(max_key))


FULL_SCOPE = Scope()


@dataclass(frozen=True)
class Span:
    """An arrival time range from `start` (inclusive) to `end` (exclusive). Both are optional.

    A span is applied only once, so set `end` unless no more rows can arrive within the range.
    """

    start: datetime | None = None
    end: datetime | None = None

    @property
    def name(self) -> str:
        """The identifier under which this span's run is recorded."""
        bounds = (self.start, self.end)
        return "_".join(
            f"{bound:%Y%m%dT%H%M%S%f}" if bound else "open" for bound in bounds
        )

    def select(self, rows: DataFrame, time_col: str) -> DataFrame:
        """Filter `rows` to this span on `time_col`, using a predicate that can be pushed down."""
        conditions = (
            [F.col(time_col) >= timestamp_ntz_literal(self.start)] if self.start else []
        )
        conditions += (
            [F.col(time_col) < timestamp_ntz_literal(self.end)] if self.end else []
        )
        return rows.filter(all_of(conditions))
