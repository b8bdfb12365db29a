"""Jobs that ingest newly delivered CSV exports and merge them into the stored tables."""
