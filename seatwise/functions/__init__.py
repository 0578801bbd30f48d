"""Column expressions shared by the operators (blank tests, parsing, formatting, rules)."""
