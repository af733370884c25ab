"""Structured Streaming versions of the loads that consume arriving files."""
