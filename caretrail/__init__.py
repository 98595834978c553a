"""Warehouse, feature and risk-model jobs for longitudinal health records on Apache Spark."""

__version__ = "0.1.0"
