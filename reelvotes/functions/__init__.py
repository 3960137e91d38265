"""Column expressions shared by the operators. They use only Spark's built-in functions."""
