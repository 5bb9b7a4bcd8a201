"""DataFrame operators: extraction, ingest, records, marts, quality and analytics."""
