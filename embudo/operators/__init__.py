"""Reusable DataFrame operators: dedup, numbering, top-k, tiers, periods."""
