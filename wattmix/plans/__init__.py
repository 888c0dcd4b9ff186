"""Batch jobs that run operators and write the results to their output directories."""
