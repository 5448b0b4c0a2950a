"""Neighbourhood-based collaborative filtering using the Pearson correlation over co-rated items."""
