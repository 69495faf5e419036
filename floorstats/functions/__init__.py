"""Column expressions for the business rules, using Spark's built-in functions."""
