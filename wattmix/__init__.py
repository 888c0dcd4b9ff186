"""Spark jobs and analyses for a power grid's generation mix."""
