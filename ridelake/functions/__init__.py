"""Column expressions that use only Spark built-ins, so they benefit from code generation."""
