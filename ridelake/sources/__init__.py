"""Readers and writers for lake tables and incoming source files."""
