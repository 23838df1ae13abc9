"""Data quality checks for API pages, feeds and fact tables."""
