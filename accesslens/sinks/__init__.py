"""Writers of totals: text lines, key-value hashes and SQL tables."""
