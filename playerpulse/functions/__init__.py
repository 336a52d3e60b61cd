"""Column expressions: cleaning helpers, features, rules and validation."""
