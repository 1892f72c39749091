"""Spark ML models that are trained, evaluated on held-out data and saved for later scoring."""
