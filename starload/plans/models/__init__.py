"""Statistical models of outages. All are deterministic and ignore readings with unknown values."""
