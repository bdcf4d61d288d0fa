"""Delay models trained with MLlib on pre-aggregated flights."""
