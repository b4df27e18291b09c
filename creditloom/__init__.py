"""Consumer-lending ETL, cross-database reconciliation and daily risk reporting on Spark."""

__version__ = "0.1.0"
