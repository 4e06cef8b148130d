"""Column expressions: derived fields, keyed hashes, JSON field checks, KS p-values."""
