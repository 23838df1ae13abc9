"""Serving layer for the gold star schema: single and batch requests, display tables and exports."""
