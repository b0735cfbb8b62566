"""Title rankings, title similarity and rule-based recommendations."""
