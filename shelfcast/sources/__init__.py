"""I/O for raw files, stored tables, reports and scratch space."""
