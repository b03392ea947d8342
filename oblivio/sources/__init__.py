"""Inputs: declared schemas, CSV file scans, landed line tables and Hadoop file-system helpers."""
