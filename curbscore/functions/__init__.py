"""Column expressions that use only built-in Spark functions and return null instead of raising."""
