"""Whole jobs over a folder of tables."""
