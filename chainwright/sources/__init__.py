"""Readers for the fleet tables, and fault-tolerant writers for tables and files."""
