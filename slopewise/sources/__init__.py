"""Readers for tables with declared schemas, and writers for reports, models and incrementally updated tables."""
