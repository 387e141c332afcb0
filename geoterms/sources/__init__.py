"""Readers and writers for feed files, post tables, result tables and exports."""
