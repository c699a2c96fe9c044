"""Column expressions, one business rule each."""
