"""Column expressions. All run in the JVM; the package uses no Python UDFs."""
