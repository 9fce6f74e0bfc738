"""Generic DataFrame transformations that work with any schema and key."""
