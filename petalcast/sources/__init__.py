"""Readers that turn recorded API responses and stored text tables into typed DataFrames."""
