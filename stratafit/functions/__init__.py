"""Row-level building blocks: SQL expression builders and small Arrow helpers."""
