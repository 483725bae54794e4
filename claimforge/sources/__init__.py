"""Readers and writers: source tables, JSON lines, the partitioned lake."""
