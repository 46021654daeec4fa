"""Anomaly detection using k-means on latency and status code. The smallest cluster is treated as anomalous."""
