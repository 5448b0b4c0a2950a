"""Iterative algorithms on the user-item graph. Ratings are partitioned once and only per-id values are shuffled."""
