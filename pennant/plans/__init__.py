"""Idempotent, multi-step batch jobs that read from paths and write tables."""
