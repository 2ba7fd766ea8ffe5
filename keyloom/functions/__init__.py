"""Column expressions for text, tokens and sparse vectors. All run inside the JVM."""
