"""Column expressions: JVM-side building blocks, no Python UDFs."""
