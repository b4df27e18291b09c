"""Parse raw text extracts into typed records and validate them against named rules."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType

from creditloom.functions.columns import all_of, holds, matching_condition_names
from creditloom.functions.dates import DATE_FORMATS, parse_date
from creditloom.functions.numbers import parse_decimal, ratio
from creditloom.functions.text import clean_code, clean_text, strip_padding

Rules = Mapping[str, Column]


def clean_records(
    raw: DataFrame,
    types: Mapping[str, DataType],
    code_cols: Collection[str] = (),
    date_formats: tuple[str, ...] = DATE_FORMATS,
) -> DataFrame:
    """Cast the string columns named in `types`, preserving all rows and all other columns.

    Padding is stripped, blanks become null and `code_cols` are upper-cased. Unparseable values
    become null. The original strings are kept in the struct column `raw` for quarantine.
    """

    def clean_column(name: str, target_type: DataType) -> Column:
        if isinstance(target_type, DecimalType):
            return parse_decimal(strip_padding(name), target_type)
        if isinstance(target_type, DateType):
            return parse_date(strip_padding(name), date_formats)
        return (clean_code(name) if name in code_cols else clean_text(name)).try_cast(
            target_type
        )

    typed_cols = {
        name: clean_column(name, target_type) for name, target_type in types.items()
    }
    return raw.withColumns({**typed_cols, "raw": F.struct(*types)})


def validate_records(records: DataFrame, rules: Rules) -> DataFrame:
    """Add `failed_rules` (the names of the rules a row fails, in rule order) and `is_valid`.

    A rule that evaluates to null counts as failed.
    """
    rule_results = {name: holds(rule) for name, rule in rules.items()}
    return records.withColumns(
        {
            "failed_rules": matching_condition_names(
                {name: ~passed for name, passed in rule_results.items()}
            ),
            "is_valid": all_of(rule_results.values()),
        }
    )


def filter_valid_rows(validated: DataFrame) -> DataFrame:
    """Return the records that passed every rule, without the `raw` and validation columns."""
    return validated.filter("is_valid").drop("raw", "failed_rules", "is_valid")


def filter_quarantined_rows(validated: DataFrame) -> DataFrame:
    """Return the invalid records with their failed rules and any raw text."""
    return validated.filter(~F.col("is_valid")).drop("is_valid")


def validation_summary(
    validated: DataFrame, rule_names: Collection[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return rows checked, rows failed and failure rate per group and rule, even if none failed."""
    failure_counts = [
        F.struct(
            F.lit(name).alias("rule_name"),
            F.count_if(F.array_contains("failed_rules", name)).alias("failed"),
        )
        for name in rule_names
    ]
    return (
        validated.groupBy(*group_cols)
        .agg(F.count("*").alias("checked"), F.array(*failure_counts).alias("failures"))
        .select(*group_cols, "checked", F.inline("failures"))
        .select(
            *group_cols,
            "rule_name",
            "checked",
            "failed",
            ratio("failure_rate", "failed", "checked"),
        )
    )
