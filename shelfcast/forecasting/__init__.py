"""Demand forecasting: model families, evaluation and persistence."""
