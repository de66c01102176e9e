"""Incremental extraction, cleaning and labelling of pages and rows from streaming file sources."""
