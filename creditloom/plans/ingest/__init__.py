"""Ingestion: database extracts, nightly pulls, and a unified view of three source systems."""
