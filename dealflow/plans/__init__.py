"""Runnable jobs over one export delivery, the warehouse refresh, incremental merges and stream runs."""
