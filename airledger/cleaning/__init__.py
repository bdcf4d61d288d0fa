"""Transformations that clean and enrich raw tables. This package performs no I/O."""
