"""Structured Streaming jobs: topic ingest, request scoring and running topic totals.

Each job keeps a checkpoint so a restart resumes where it stopped, and
writes every micro-batch under its own batch id, so a replayed micro-batch
overwrites itself instead of adding rows twice.
"""
