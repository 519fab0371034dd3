"""Readers and writers: input tables, CSV exports, snapshots and keyed tables."""
