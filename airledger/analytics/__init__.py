"""Analytical queries over the clean tables, implemented as DataFrame transformations."""
