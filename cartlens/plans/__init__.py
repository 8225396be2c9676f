"""Batch jobs that orchestrate cleaning, metrics, warehouse builds, reporting and publishing."""
