"""Readers for landing tables and raw feed files, and writers for staging."""
