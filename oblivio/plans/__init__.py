"""Whole jobs: single requests, in-place rewrites, request batches and landing ingest."""
