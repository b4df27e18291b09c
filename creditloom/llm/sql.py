"""Queries for the corpus results that can be expressed in DuckDB SQL."""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
           nullif(min(page_id) OVER (PARTITION BY html), page_id) AS earlier_page
    FROM pages)
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
       if(payload_bytes >= 100 AND earlier_page IS NOT NULL, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', earlier_page, NULL) AS refers_to
FROM payloads"""
