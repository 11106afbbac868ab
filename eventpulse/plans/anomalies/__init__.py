"""Statistical anomaly detection rules for revenue, errors, traffic, prices and accounts."""
