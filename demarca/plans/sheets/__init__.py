"""Metadata sheet jobs: ingestion, validation and suggested fixes for editors."""
