"""Tests that the CLI passes its options to the jobs."""

from pathlib import Path

import pytest

from creditloom.catalog import discover_queries
from creditloom.cli import main
from creditloom.sources.bundle import get_manifest_table
from creditloom.sources.versioned_table import VersionedTable
from tests.support import rows_of


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    listed = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert listed.keys() == discover_queries().keys()


def test_job_filters_by_days_and_products(spark, awkward_folder, out):
    scope_args = ["--days", "2024-02-28", "2024-02-29", "--products", "B"]
    main(["detail-report", "--data", awkward_folder, "--out", out, *scope_args])
    published = rows_of(get_manifest_table(spark, out).read(), "report_date")
    assert published == {("2024-02-28",): 3, ("2024-02-29",): 3}
    assert set(rows_of(spark.read.parquet(f"{out}/payouts"), "product")) == {("B",)}


@pytest.mark.parametrize(
    "command, table, column, values",
    [
        (
            "wait-curves --as-of 2024-05-01 --horizon-hours 2 9",
            "horizons",
            "horizon_hours",
            {2, 9},
        ),
        (
            "segment-search --along product --min-applications 1",
            "segments",
            "total_level",
            {0, 1},
        ),
        (
            "match-leftovers --days-apart 0 --amount-apart 0",
            "leftovers",
            "group_cost",
            {0},
        ),
    ],
    ids=["wait-curves", "segment-search", "match-leftovers"],
)
def test_analysis_command_applies_options(
    spark, awkward_folder, out, command, table, column, values
):
    main([*command.split(), "--data", awkward_folder, "--out", out])
    output_df = VersionedTable(spark, str(next(Path(out).rglob(table)))).read()
    assert {value for (value,) in rows_of(output_df, column)} == values


def test_query_saves_result_as_parquet(spark, awkward_folder, out):
    main(
        [
            "query",
            "--name",
            "credit_summary",
            "--data",
            awkward_folder,
            "--save-to",
            out,
        ]
    )
    assert rows_of(spark.read.parquet(out)) == rows_of(
        discover_queries()["credit_summary"](spark, awkward_folder)
    )


def test_process_monitor_requires_as_of(capsys):
    with pytest.raises(SystemExit):
        main(["process-monitor", "--data", "in", "--out", "out"])
    assert "--as-of" in capsys.readouterr().err
