"""Column expressions. All of them run inside the JVM; the library uses no Python UDFs."""
