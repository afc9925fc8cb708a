"""Atomic table writes: a failure at any point leaves either the old rows or the new ones."""
