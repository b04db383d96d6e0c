"""Column-expression builders: pure functions from Columns to Columns, all JVM-side."""
