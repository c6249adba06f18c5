"""Scalers, linear models and boosted trees, fitted using distributed aggregations."""
