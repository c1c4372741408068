"""Transform raw exports into the cleaned account, transaction and master tables."""
