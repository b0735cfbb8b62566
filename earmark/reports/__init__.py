"""Exact and approximate reports on audiences and titles."""
