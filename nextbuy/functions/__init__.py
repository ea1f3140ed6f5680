"""Column expressions. All use Spark built-in functions and support code generation."""
