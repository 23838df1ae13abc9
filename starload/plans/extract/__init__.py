"""Bronze layer: page fetching, pagination rules and raw record validation."""
