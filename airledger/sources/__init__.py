"""Utilities for reading raw inputs, publishing datasets and persisting intermediate results."""
