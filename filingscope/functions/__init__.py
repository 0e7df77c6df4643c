"""Column expressions: everything here maps Columns to Columns and runs in the JVM."""
