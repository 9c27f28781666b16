"""Ledger models: classification, name matching, forecasting, clustering and anomaly detection."""
