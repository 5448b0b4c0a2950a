"""Readers and writers for input tables, raw text files, reports and persisted tables."""
