"""Readers and writers for input tables, CSV exports, job outputs and shared scratch storage."""
