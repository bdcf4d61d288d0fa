"""Small NumPy helpers that run inside tasks, on one batch at a time."""
