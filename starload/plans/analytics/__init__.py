"""Exact analytics on the fact tables. Null, NaN and infinite outages are treated as unknown."""
