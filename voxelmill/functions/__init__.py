"""Column expressions and small array helpers used by the operators."""
