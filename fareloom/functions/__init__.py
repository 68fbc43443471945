"""Column expression helpers that take column names and are evaluated entirely in the JVM."""
