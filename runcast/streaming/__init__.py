"""Restartable streaming versions of the ingest jobs."""
