"""Lending jobs and reports, with one package per subject area.

In each package, the topic modules hold the logic: DataFrame transformations, and `run_*` jobs
that write their results to a directory. `queries` binds that logic to a directory of input tables
with the standard parameters. `sql` provides reference implementations in plain DuckDB SQL, and the
tests compare the two.
"""
