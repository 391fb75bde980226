"""Whole jobs: read the tables from a folder, run an operator, write or return the result."""
