"""Structured Streaming jobs that keep the tables current as flight reports and weather responses arrive."""
