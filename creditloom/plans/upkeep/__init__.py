"""Table maintenance: incremental merges, status history, backfills and restatements."""
