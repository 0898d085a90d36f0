"""Readers and writers: tables, raw CSV files, snapshots, models and message topics."""
