"""Column expressions shared by the operators. All use Spark built-in functions, with no Python UDFs."""
