"""Inputs of the opportunity jobs: Parquet tables, CSV export files, rates."""
