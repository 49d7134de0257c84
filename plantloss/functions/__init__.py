"""Column expressions: the per-run formulas and aggregate helpers used by the operators."""
