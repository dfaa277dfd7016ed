"""Whole jobs: read inputs from given locations, run operators, store results."""
