"""User engagement and retention metrics."""
