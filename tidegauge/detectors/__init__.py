"""Anomaly detectors. Each adds a ``score`` column (higher is more anomalous), and most also add ``is_anomaly``."""
