"""Data integrity controls that report invalid or inconsistent records."""
