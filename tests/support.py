"""Helpers for building small test inputs and comparing Spark results against DuckDB."""

from __future__ import annotations

import io
import math
import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DateType, DecimalType, StructType, TimestampNTZType

from creditloom.sources.tables import SCHEMAS

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

_PARSERS = {
    DateType: date.fromisoformat,
    TimestampNTZType: datetime.fromisoformat,
    DecimalType: Decimal,
}


def sample_folder(name: str) -> str:
    """Return the sample data directory for the given scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def make_arrow_table(schema: str, rows: Iterable[tuple | Mapping]) -> pa.Table:
    """Build an Arrow table from tuples or dicts.

    Omitted fields are null. Dates, timestamps and decimals may be given as strings.
    """
    spark_schema = StructType.fromDDL(schema)
    records = [
        dict(row if isinstance(row, Mapping) else zip(spark_schema.names, row))
        for row in rows
    ]
    for field in spark_schema:
        parse = _PARSERS.get(type(field.dataType))
        for record in records:
            if parse and isinstance(record.get(field.name), (str, int)):
                record[field.name] = parse(record[field.name])
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | Mapping]
) -> DataFrame:
    """Build a Spark DataFrame. See `make_arrow_table` for the accepted row formats."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def table(
    spark: SparkSession, name: str, rows: Iterable[Mapping], **defaults
) -> DataFrame:
    """Build a DataFrame for the named input table, filling omitted fields from `defaults`."""
    return make_df(spark, SCHEMAS[name], [{**defaults, **row} for row in rows])


def rows_of(rows: DataFrame, *columns: str) -> Counter:
    """Collect rows into a multiset of tuples, with dates, timestamps and decimals as strings."""
    return Counter(
        tuple(map(_normalize_value, row))
        for row in rows.select(*columns or ["*"]).collect()
    )


def _normalize_value(value):
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return str(value) if isinstance(value, (date, Decimal)) else value


def assert_rows(rows: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the DataFrame has exactly the expected rows, in any order; see `rows_of`."""
    assert rows_of(rows) == Counter(expected)


def data_files(folder: str) -> dict[str, int]:
    """Map Parquet file names in `folder` to modification times. Fail if there are no files."""
    mtimes = {
        file.name: file.stat().st_mtime_ns for file in Path(folder).glob("*.parquet")
    }
    assert mtimes
    return mtimes


def physical_plan(rows: DataFrame) -> str:
    """Return the output of `explain("formatted")` as a string."""
    with redirect_stdout(io.StringIO()) as output:
        rows.explain("formatted")
    return output.getvalue()


def count_scanned_rows(rows: DataFrame, folder: str) -> int:
    """Run the query and count rows output by Parquet scans of `folder`, before Spark filters."""
    with settings(rows.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        query_df = rows.select("*")
        query_df.collect()
    leaves = query_df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [leaves.apply(i) for i in range(leaves.size())]
    return sum(
        scan.metrics().apply("numOutputRows").value()
        for scan in scans
        if scan.nodeName().startswith("Scan parquet")
        and folder in scan.relation().location().rootPaths().mkString()
    )


@contextmanager
def recorded_scans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the location and filters of each Parquet scan planned by actions in the block.

    The yielded list is populated only after the block exits.
    """
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_latest_executions(count: int) -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList().takeRight(count)
        return [executions.apply(i) for i in range(executions.size())]

    def get_last_execution_id() -> int:
        return max(
            (execution.executionId() for execution in get_latest_executions(1)),
            default=-1,
        )

    scans, baseline_id = [], get_last_execution_id()
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield scans
    for execution in get_latest_executions(get_last_execution_id() - baseline_id):
        plan = execution.physicalPlanDescription()
        scans += set(
            re.findall(
                r"^Location: .*?^ReadSchema: .*?$", plan, re.MULTILINE | re.DOTALL
            )
        )


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def connect_duckdb(
    data_dir: str, tables: Iterable[str] = SCHEMAS
) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the input tables in `data_dir` registered as views."""
    connection = duckdb.connect()
    for name in tables:
        path = Path(data_dir) / f"{name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(name)
    return connection


def _sort_rows(rows: pa.Table) -> list[tuple]:
    """Sort rows by non-float columns first, so floating-point noise cannot change the order."""
    exact_mask = [not pa.types.is_floating(field.type) for field in rows.schema]

    def sort_key(row: tuple) -> tuple:
        return repr(
            [value for value, is_exact in zip(row, exact_mask) if is_exact]
        ), repr(row)

    return sorted(zip(*[column.to_pylist() for column in rows.columns]), key=sort_key)


def _values_match(value, expected) -> bool:
    if isinstance(value, float) and isinstance(expected, float):
        return math.isclose(value, expected, rel_tol=1e-9, abs_tol=1e-12)
    return value == expected


def _normalize_schema(rows: pa.Table) -> list[tuple[str, str]]:
    """Return column names and types, omitting list element names, which differ between engines."""
    return [
        (
            field.name,
            f"list<{dtype.value_type}>" if pa.types.is_list(dtype) else str(dtype),
        )
        for field, dtype in zip(rows.schema, rows.schema.types)
    ]


def assert_matches_sql(
    rows: DataFrame, sql: str, data_dir: str, tables: Iterable[str] = SCHEMAS
) -> None:
    """Assert that the DataFrame's columns, types and rows match the DuckDB query result."""
    with connect_duckdb(data_dir, tables) as connection:
        expected = connection.sql(sql).to_arrow_table()
    actual = rows.toArrow()
    assert _normalize_schema(actual) == _normalize_schema(expected), (
        _normalize_schema(actual),
        _normalize_schema(expected),
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for row, expected_row in zip(_sort_rows(actual), _sort_rows(expected)):
        assert all(map(_values_match, row, expected_row)), (row, expected_row)
