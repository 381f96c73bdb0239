"""Fitted baselines, forecasts and scores. Each returns actual outcomes alongside predictions."""
