"""Column-level helpers built only from Spark's built-in expressions, so they stay
inside whole-stage code generation."""
