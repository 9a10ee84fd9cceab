"""Models trained on historical data with Spark. Each is reproducible and evaluated against a baseline."""
