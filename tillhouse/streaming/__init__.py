"""Streaming jobs that update warehouse tables from incoming files with exactly-once semantics."""
