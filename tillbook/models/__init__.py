"""Forecasting, scoring and recommendation models trained on historical sales."""
