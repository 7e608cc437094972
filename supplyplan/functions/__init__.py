"""Column expressions, rule chains and calendar helpers shared by the operators."""
