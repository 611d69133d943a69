"""Structured Streaming jobs that read the folders where the feeds deliver Parquet files.

Each ``start_*`` function starts a query that keeps its checkpoint in ``<lake>/checkpoints`` and resumes
from it. With an ``interval`` it runs until stopped; without one it processes the available data and terminates.
The ``stream_*`` functions replay a landed table through one of these jobs and return the stored output.
"""
