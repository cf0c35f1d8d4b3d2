"""Readers for flight CSV files, the weather service and its JSON responses, and staged CSV files."""
