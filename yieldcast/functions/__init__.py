"""Column expressions: lenient casts, state keys, keyed hashing, soil indices."""
