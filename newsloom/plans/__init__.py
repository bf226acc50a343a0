"""Whole jobs: ingestion, table maintenance and the catalogue of named jobs."""
