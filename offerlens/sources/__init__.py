"""Readers and writers for Parquet tables, JSON Lines feeds, CSV exports and scratch storage."""
