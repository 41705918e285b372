"""Column expressions that run in the JVM, need no shuffle and work on both batch and streaming DataFrames."""
