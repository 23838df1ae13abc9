"""Storage layer: shared scratch space, tables with atomic writes, the warehouse and databases."""
