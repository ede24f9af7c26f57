"""Column expressions for parsing raw text. All use Spark's built-in functions rather than UDFs."""
