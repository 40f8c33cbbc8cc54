"""Column expressions for row-level business rules, all evaluated in the JVM."""
