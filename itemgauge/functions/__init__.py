"""Column expressions. Everything here evaluates inside the JVM; there are no Python UDFs."""
