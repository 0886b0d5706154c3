"""Models trained on the trade feed: settlement fails, volumes, anomalies, confirmation matching and risk."""
