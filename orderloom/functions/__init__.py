"""Column expressions that use only Spark SQL built-ins and never fail on malformed input."""
