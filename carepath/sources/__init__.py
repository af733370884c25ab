"""Readers of extract tables and raw exports, and versioned or append-only tables."""
