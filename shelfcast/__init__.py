"""Retail sales analytics and demand forecasting on Spark."""

__version__ = "0.1.0"
