"""Distributed building blocks shared by several operators."""
