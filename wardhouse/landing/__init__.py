"""Landing zone: raw payload ingestion, contract validation, change detection and provenance."""
