"""Column expressions built from native Spark functions, evaluated entirely in the JVM."""
