"""DataFrame operators: staging, quality checks, the sales fact, metrics, reports, change-feed history,
account hierarchy, one-pass sketches and win-probability scoring."""
