"""End-to-end jobs that ingest feeds into the data lake and build the reporting tables."""
