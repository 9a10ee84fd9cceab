"""Batch jobs. Each takes DataFrames and a `Warehouse`, and commits its changes atomically."""
