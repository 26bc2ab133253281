"""Column expressions: court geometry, scoring rules, labels and JSON parsing."""
