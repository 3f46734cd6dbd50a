"""Forecasting and charge planning for electric-vehicle fleets, on Apache Spark."""

__version__ = "0.1.0"
