"""Enrich fact rows with customer profiles and risk tiers without dropping or duplicating rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.columns import holds
from creditloom.operators.codes import assign_risk_tier
from creditloom.operators.joins import lookup_join
from creditloom.sources.tables import Tables


def attach_profile(
    facts: DataFrame,
    profiles: DataFrame,
    id_col: str,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Add the customer's profile columns and `has_profile`; unmatched rows get a null profile.

    `id_col` uniquely identifies a fact row. `sample_from` is passed through to `lookup_join`.
    """
    flagged = profiles.withColumn("has_profile", F.lit(True))
    enriched = lookup_join(
        facts, flagged, ["customer_id"], [id_col], sample_from=sample_from
    )
    return enriched.withColumn("has_profile", holds("has_profile"))


def with_risk_tier(
    facts: DataFrame, tables: Tables, id_col: str, sample_from: DataFrame | None = None
) -> DataFrame:
    """Apply `attach_profile`, then assign `risk_tier` from the customer's risk score."""
    enriched = attach_profile(facts, tables["customer_profile"], id_col, sample_from)
    return assign_risk_tier(enriched, tables["tier_band"])
