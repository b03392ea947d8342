"""Structured Streaming jobs: the request log and landed files, processed once each."""
