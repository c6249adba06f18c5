"""Column expressions for parsing, seeded hashing and regression metrics."""
