"""Apply code mappings and score bands to detail rows.

These lookup tables are usually tiny, and a shuffle on such low-cardinality keys would be badly
skewed. They are therefore inlined into the query plan as expressions after a size check. Larger
tables fall back to a join.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from creditloom.domain import UNTIERED
from creditloom.functions.columns import all_of, first_matching_name
from creditloom.operators.joins import lookup_join

MAX_INLINE_ROWS = 200
SCORE_BUCKETS = 1024


def _collect_if_small(table: DataFrame) -> list[Row] | None:
    """Collect all rows in ascending order, or return None if there are too many to inline."""
    rows = table.take(MAX_INLINE_ROWS + 1)
    return sorted(rows) if len(rows) <= MAX_INLINE_ROWS else None


class StatusMap:
    """A mapping from source system `status_code` to canonical `status`. Codes must be unique."""

    def __init__(self, table: DataFrame):
        self._table = table.select("status_code", "status")
        self._rows = _collect_if_small(self._table)

    def translate(self, rows: DataFrame, targets: Mapping[str, str]) -> DataFrame:
        """Add a status column for each entry in `targets`, which maps code columns to output names.

        Codes are matched exactly as stored, and unmapped codes get a null status. The added
        `is_unmapped` column flags rows in which any non-null code has no mapping.
        """
        translated = rows
        for code, status in targets.items():
            translated = self._with_status(translated, code, status)
        all_mapped = all_of(
            F.col(c).isNull() | F.col(s).isNotNull() for c, s in targets.items()
        )
        return translated.select(
            *rows.columns, *targets.values(), (~all_mapped).alias("is_unmapped")
        )

    def _with_status(self, rows: DataFrame, code: str, status: str) -> DataFrame:
        if self._rows is None:
            return lookup_join(
                rows, self._table.toDF(code, status), [code], spread_by=rows.columns
            )
        status_by_code = F.create_map(
            *[F.lit(value) for row in self._rows for value in row]
        )
        return rows.withColumn(
            status, F.try_element_at(status_by_code.cast("map<string,string>"), code)
        )


def assign_risk_tier(
    rows: DataFrame, bands: DataFrame, score: str = "risk_score"
) -> DataFrame:
    """Add `risk_tier`: the first band by name with lo <= score < hi, or UNTIERED if none match."""
    bands = bands.select("risk_tier", "lo", "hi")
    inline_bands = _collect_if_small(bands)
    if inline_bands is None:
        return _assign_by_join(rows, bands, score)
    value = F.col(score)
    tier_conditions = {
        band.risk_tier: (value >= band.lo) & (value < band.hi) for band in inline_bands
    }
    return rows.withColumn("risk_tier", first_matching_name(tier_conditions, UNTIERED))


def _assign_by_join(rows: DataFrame, bands: DataFrame, score: str) -> DataFrame:
    """Assign tiers using a bucketed range join between the distinct scores and the bands."""
    min_score, max_score = bands.agg(F.min("lo"), F.max("hi")).first()
    bucket_width = max(float(max_score - min_score), 1.0) / SCORE_BUCKETS

    def to_bucket(name: str) -> Column:
        return F.floor((F.col(name) - min_score).cast("double") / bucket_width)

    band_buckets = bands.filter(F.col("lo") < F.col("hi")).withColumn(
        "_cell", F.explode(F.sequence(to_bucket("lo"), to_bucket("hi")))
    )
    tiers = (
        rows.select(score, to_bucket(score).alias("_cell"))
        .distinct()
        .join(band_buckets, "_cell")
        .filter((F.col(score) >= F.col("lo")) & (F.col(score) < F.col("hi")))
        .groupBy(score)
        .agg(F.min("risk_tier").alias("risk_tier"))
    )
    return lookup_join(rows, tiers, [score], spread_by=rows.columns).select(
        *rows.columns, F.coalesce("risk_tier", F.lit(UNTIERED)).alias("risk_tier")
    )
