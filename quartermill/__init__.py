"""Quarterly company fundamentals on Spark: load provider responses, build features, fit and evaluate forecasts."""
