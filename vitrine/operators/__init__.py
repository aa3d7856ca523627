"""Reusable DataFrame operators: ranking, joins and upserts, dimensions, data quality."""
