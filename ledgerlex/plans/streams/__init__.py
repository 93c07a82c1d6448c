"""Queries that backfill the streaming jobs from stored tables."""
