"""Clean the raw session and catalog exports and join them."""
