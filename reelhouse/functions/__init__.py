"""Column expressions: title text, rating rules, formatting and factor scores."""
