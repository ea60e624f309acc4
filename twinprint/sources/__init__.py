"""Readers for the input tables, and storage for results, models and intermediate tables."""
