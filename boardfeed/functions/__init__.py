"""Column-level helpers: text normalisation, keys, clocks, season names, scores, similarity."""
