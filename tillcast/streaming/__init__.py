"""Structured Streaming jobs that keep stored orders, reports and forecasts up to date."""
