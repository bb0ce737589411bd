"""Idempotent merges of new extracts into existing tables."""
