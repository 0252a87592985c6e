"""Column-level rules, written with built-in Spark expressions only."""
