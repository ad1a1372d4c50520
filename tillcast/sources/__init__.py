"""Readers that convert channel feeds, export lines and CSV folders into unified order lines."""
