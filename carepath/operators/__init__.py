"""Reusable relational steps: keyed dedup, report merges, temporal joins, diagnostics."""
