"""Structured Streaming jobs: incremental forms of the table jobs, with exactly-once sinks.

Every job checkpoints its progress, so a stopped job resumes where it left off,
and writes results through sinks that are idempotent per micro-batch id.
"""
