"""Readers with declared schemas, run-file scans and sinks."""
