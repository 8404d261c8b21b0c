"""Reusable DataFrame operators: merges, date spines, as-of joins, gap filling, sketches."""
