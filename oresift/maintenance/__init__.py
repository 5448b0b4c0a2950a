"""Incremental maintenance of stored tables as new files and ratings arrive."""
