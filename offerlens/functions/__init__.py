"""Column expressions shared by the operators. All use Spark built-in functions and run in the JVM."""
