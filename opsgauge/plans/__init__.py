"""Batch jobs that load feeds from raw files into the bronze, silver and gold layers."""
