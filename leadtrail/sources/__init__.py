"""Input table schemas, readers and raw feed ingestion."""
