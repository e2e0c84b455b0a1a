"""Column expressions used by the operators: text, regex, seeded draws and times."""
