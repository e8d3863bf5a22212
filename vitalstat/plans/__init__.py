"""Whole jobs: each reads the stored tables from a folder and returns one
result DataFrame. They compose the transforms in ``vitalstat.operators``."""
