"""Column expressions: field parsing, string hashing, time helpers."""
