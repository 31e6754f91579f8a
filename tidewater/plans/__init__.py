"""Whole jobs: read the raw tables, run the transforms, write and read back lake tables."""
