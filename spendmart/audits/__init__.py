"""Data quality audits for dropped, merged, double-counted, invalid and anomalous rows in the loads and marts."""
