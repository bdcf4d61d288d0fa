"""Column expressions that decode and normalize scalar values."""
