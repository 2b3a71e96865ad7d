"""Batch jobs: each reads its input, applies operators and publishes tables to a lake."""
