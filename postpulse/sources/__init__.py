"""Readers for stored tables and stream sources."""
