"""DataFrame-to-DataFrame operators: stored points, windows, anomalies, quality, ordering, graphs."""
