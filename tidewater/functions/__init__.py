"""Column expressions (all JVM-side) and functions registered for SQL."""
