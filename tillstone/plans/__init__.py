"""Batch jobs that combine operators with the store."""
