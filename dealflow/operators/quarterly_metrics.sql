SELECT * FROM quarterly_metrics
