"""Column expressions: each takes columns and returns columns, and starts no job."""
