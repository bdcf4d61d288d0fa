"""Build stored datasets and keep them up to date. Every step is safe to rerun after an interruption."""
