"""Structured Streaming jobs: scoring, counters with state, and incremental ingest.

Every query takes a checkpoint location; stopping and restarting with the same
checkpoint resumes from the stored source offsets and state.
"""
