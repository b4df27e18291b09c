"""Baseline models for reporting: propensity scores, risk tiers, clusters and volume forecasts."""
