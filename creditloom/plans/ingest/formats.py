"""Monitor format drift in the codes, numbers and dates delivered by the source databases."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from string import ascii_letters, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.functions.dates import day_of
from creditloom.functions.text import clean_text
from creditloom.operators.rows import union_sources
from creditloom.sources.tables import Tables

MONITORED_COLUMNS = {
    "raw_application": ("product", "status", "amount", "annual_rate", "biz_date"),
    "raw_drawdown": ("product", "status", "amount", "draw_date"),
}


def to_format_pattern(text: Column) -> Column:
    """Replace each ASCII digit with 9 and each ASCII letter with A; return null for blank text."""
    pattern = F.translate(
        text, digits + ascii_letters, "9" * len(digits) + "A" * len(ascii_letters)
    )
    return F.when(clean_text(text).isNotNull(), pattern)


def format_drift(
    tables: Tables, monitored_cols: Mapping[str, Sequence[str]] = MONITORED_COLUMNS
) -> DataFrame:
    """Profile each monitored column per pull date, deduplicating redelivered rows.

    `new_shape_records` counts values whose format pattern was not seen on an earlier date. A spike
    means a source has changed its output, often before any validation rule fails. Each aggregation
    rolls up the previous one, so the only window covers just one row per date for each pattern.
    """

    def unpivot_table(name: str) -> DataFrame:
        loads_df = (
            tables[name]
            .select("load_id", "extracted_at", *monitored_cols[name])
            .distinct()
        )
        pull_date = day_of("extracted_at").alias("pull_date")
        return loads_df.unpivot(
            pull_date, list(monitored_cols[name]), "column_name", "value"
        )

    group_keys = ["source_table", "column_name"]
    pattern = F.col("shape")
    record_count = F.col("records")
    has_pattern = pattern.isNotNull()

    def sum_if(value: Column, condition: Column) -> Column:
        return F.sum(F.when(condition, value).otherwise(0))

    first_seen = F.min("pull_date").over(Window.partitionBy(*group_keys, "shape"))
    return (
        union_sources(
            {name: unpivot_table(name) for name in monitored_cols}, "source_table"
        )
        .groupBy(*group_keys, "pull_date", "value")
        .agg(F.count("*").alias("records"))
        .groupBy(
            *group_keys, "pull_date", to_format_pattern(F.col("value")).alias("shape")
        )
        .agg(F.sum(record_count).alias("records"), F.count("*").alias("values"))
        .withColumn("is_new", F.col("pull_date") == first_seen)
        .groupBy(*group_keys, "pull_date")
        .agg(
            F.sum(record_count).alias("records"),
            sum_if(record_count, ~has_pattern).alias("missing"),
            sum_if(F.col("values"), has_pattern).alias("distinct_values"),
            F.count(pattern).alias("distinct_shapes"),
            F.min_by(
                pattern, F.when(has_pattern, F.struct(-record_count, pattern))
            ).alias("top_shape"),
            sum_if(record_count, has_pattern & F.col("is_new")).alias(
                "new_shape_records"
            ),
        )
    )
