"""Ingest CSV deliveries into the typed wide table: validation, loading and quarantine."""
