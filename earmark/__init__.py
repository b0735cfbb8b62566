"""Engagement analytics for a book and audiobook service, built on PySpark."""
