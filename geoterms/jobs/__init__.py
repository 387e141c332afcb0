"""Batch jobs that load, repair and summarise stored tables."""
