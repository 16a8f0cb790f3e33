"""Column expressions: rates, labels, splits, strict parsing, vectors, JSON."""
