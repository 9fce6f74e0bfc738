"""Data sources: files, generators, relational databases and their CDC feeds."""
