"""Column expressions; each runs inside the JVM, with no Python per row."""
