"""Spark jobs for wearable health data: loading exports, KPI and goal views, dashboards and reports."""

__version__ = "0.1.0"
