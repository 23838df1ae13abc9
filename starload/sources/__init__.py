"""Data sources: landing zone tables, page files and the paginated remote API."""
