"""Regression, prediction and clustering models for the effect of rain on flights."""
