"""DataFrame operators that Spark does not provide or that need special handling for skewed keys."""
