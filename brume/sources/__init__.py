"""Readers: table folders, raw landings, the location catalog, clean CSV files."""
