"""Readers for input tables and writers for the prepared outputs."""
