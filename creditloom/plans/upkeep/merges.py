"""Upsert nightly extracts into the stored application and drawdown tables.

Conflicts are resolved by version, never by merge order, so extracts may be replayed, overlap or
arrive out of order. The tables store full rows: a column missing from the extracts keeps its
stored value on update and is null on insert.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.columns import first_matching_name, holds
from creditloom.functions.dates import timestamp_ntz_literal
from creditloom.operators.cleaning import (
    filter_quarantined_rows,
    filter_valid_rows,
    validate_records,
)
from creditloom.operators.filters import extract_daily
from creditloom.operators.rows import union_by_name
from creditloom.plans.ingest.records import (
    APPLICATION_TYPES,
    DRAWDOWN_TYPES,
    application_rules,
    clean_applications,
    clean_drawdowns,
)
from creditloom.runtime import run_concurrently
from creditloom.sources.tables import Tables
from creditloom.sources.versioned_table import VersionedTable

# Non-key columns supplied by an extract.
APPLICATION_FIELDS = ("row_version", "load_id", "customer_id", *APPLICATION_TYPES)
DRAWDOWN_FIELDS = (
    "row_version",
    "load_id",
    "application_id",
    *DRAWDOWN_TYPES,
    "is_void",
)


@dataclass(frozen=True)
class Batch:
    """Extracted rows that are merged together. `name` is the per-table idempotency key."""

    name: str
    rows: DataFrame


def get_nightly_batch(raw: DataFrame, extract_date: date) -> Batch:
    """Return the batch for `extract_date`. Merge it only after that day's extract is complete."""
    return Batch(
        f"pull-{extract_date}", extract_daily(raw, "extracted_at", extract_date)
    )


def split_into_batches(raw: DataFrame, count: int) -> list[Batch]:
    """Split rows into up to `count` equal `extracted_at` intervals, each named by its bounds."""
    min_ts, max_ts = raw.agg(F.min("extracted_at"), F.max("extracted_at")).first()
    if min_ts is None:
        return [Batch("pulls-none", raw)]
    duration = max_ts - min_ts + timedelta(microseconds=1)
    boundaries = sorted({min_ts + duration * i // count for i in range(count + 1)})
    extracted_at = F.col("extracted_at")
    return [
        Batch(
            f"pulls-{start:%Y%m%dT%H%M%S%f}-{end:%Y%m%dT%H%M%S%f}",
            raw.filter(
                (extracted_at >= timestamp_ntz_literal(start))
                & (extracted_at < timestamp_ntz_literal(end))
            ),
        )
        for start, end in pairwise(boundaries)
    ]


class _MergedTable:
    """Base class for keyed tables whose `fields` are upserted from extracts."""

    def __init__(self, spark: SparkSession, path: str, key: str, fields: Sequence[str]):
        self._key, self._fields = key, fields
        self.table = VersionedTable(spark, path, self._resolve, [key])

    def _resolve(self, rows: DataFrame) -> DataFrame:
        """Keep the highest version per key; ties prefer the original row, then the latest load."""
        precedence = F.struct("row_version", F.col("load_id").isNull(), "load_id")
        preserved_cols = rows.drop(self._key, *self._fields).columns
        return (
            rows.groupBy(self._key)
            .agg(
                F.max_by(F.struct(*self._fields), precedence).alias("winner"),
                *[F.max(name).alias(name) for name in preserved_cols],
            )
            .select(self._key, "winner.*", *preserved_cols)
            .select(*rows.columns)
        )

    def _create(self, initial_rows: DataFrame) -> None:
        if not self.table.exists():
            self.table.replace(
                initial_rows.withColumn("load_id", F.lit(None).cast("bigint"))
            )

    def _merge(self, batch_name: str, incoming: DataFrame) -> None:
        empty_target = self.table.read().limit(0)
        self.table.merge(
            batch_name,
            union_by_name([empty_target, incoming.select(self._key, *self._fields)]),
        )


class ApplicationTable(_MergedTable):
    """Current-state application table, upserted from the valid rows of each extract."""

    def __init__(self, spark: SparkSession, folder: str):
        path = f"{folder}/current_applications"
        super().__init__(spark, path, "application_id", APPLICATION_FIELDS)
        self.quarantine = VersionedTable(
            spark, f"{folder}/set_aside", lambda rows: rows.distinct(), ["load_id"]
        )

    def create(self, applications: DataFrame) -> None:
        """Create the table from `applications` if it does not exist."""
        self._create(applications.withColumn("was_stored", F.lit(True)))

    def merge(self, batch: Batch) -> None:
        """Upsert a batch's valid rows and quarantine the invalid ones."""
        validated = validate_records(
            clean_applications(batch.rows), application_rules()
        )
        run_concurrently(
            validated.sparkSession,
            partial(self._merge, batch.name, filter_valid_rows(validated)),
            partial(
                self.quarantine.merge, batch.name, filter_quarantined_rows(validated)
            ),
        )

    def read(self) -> DataFrame:
        """Return one full row per application, with its merge outcome in `action`."""
        action = first_matching_name(
            {"KEPT": F.col("load_id").isNull(), "UPDATED": F.col("was_stored")},
            "INSERTED",
        )
        return (
            self.table.read().withColumn("action", action).drop("load_id", "was_stored")
        )


class DrawdownTable(_MergedTable):
    """Current-state drawdown table, maintained from inserts, corrections and voids.

    A void is retained as a tombstone so that a late-arriving older version cannot restore the row.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(
            spark, f"{folder}/current_drawdowns", "drawdown_id", DRAWDOWN_FIELDS
        )

    def create(self, drawdowns: DataFrame) -> None:
        """Create the table from `drawdowns` if it does not exist."""
        self._create(drawdowns.withColumn("is_void", F.lit(False)))

    def merge(self, batch: Batch) -> None:
        """Clean and merge a batch's rows without validating them."""
        self._merge(
            batch.name,
            clean_drawdowns(batch.rows).withColumn("is_void", holds("deleted")),
        )

    def read(self) -> DataFrame:
        """Return one full row per non-voided drawdown; `from_pull` flags upserted rows."""
        active = self.table.read().filter(~F.col("is_void"))
        return active.withColumn("from_pull", F.col("load_id").isNotNull()).drop(
            "load_id", "is_void"
        )


def run_application_upsert(
    tables: Tables, out: str, batches: Sequence[Batch]
) -> ApplicationTable:
    """Create the application table if it does not exist and merge any unapplied batches."""
    applications = tables["credit_application"]
    target_table = ApplicationTable(applications.sparkSession, out)
    target_table.create(applications)
    for batch in batches:
        target_table.merge(batch)
    return target_table


def run_drawdown_merge(
    tables: Tables, out: str, batches: Sequence[Batch]
) -> DrawdownTable:
    """Create the drawdown table if it does not exist and merge any unapplied batches."""
    drawdowns = tables["drawdown"]
    target_table = DrawdownTable(drawdowns.sparkSession, out)
    target_table.create(drawdowns)
    for batch in batches:
        target_table.merge(batch)
    return target_table
