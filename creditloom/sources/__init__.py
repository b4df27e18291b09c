"""Data sources and sinks: databases, Parquet tables, report bundles and workbooks."""
