"""Forecasting models and hyperparameter search."""
