"""Matrix factorisation by alternating least squares with weighted regularisation (Zhou et al., 2008)."""
