"""Structured Streaming jobs.

Each job takes streaming DataFrames and an output directory and returns its ``DataStreamWriter``s,
checkpointed under that directory. The caller chooses the source and trigger and starts the queries.
All sinks are idempotent, so a job can restart without losing or duplicating rows.
"""
