"""Readers for release formats and writers for the table tiers."""
