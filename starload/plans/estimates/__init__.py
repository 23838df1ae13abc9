"""Approximate queries with documented error bounds, using sketches, sampling and pruned search."""
