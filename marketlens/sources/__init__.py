"""Reading, checking, normalizing and writing marketplace tables."""
