"""Readers for capture tables, raw pages, file listings, reference lists and forecasts."""
