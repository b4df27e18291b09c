"""Intraday versions of the daily metrics, updated with Structured Streaming.

Records can arrive days late and must never be dropped, so these jobs do not use watermarks.
Results are the same regardless of arrival order, batch size or restarts.
"""
