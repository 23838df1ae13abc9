"""Silver and gold layers: full refreshes, guarded overwrites and incremental loads."""
