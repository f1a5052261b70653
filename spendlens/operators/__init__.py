"""DataFrame-to-DataFrame operators: filters, reports, anomaly scoring, checks and policy."""
