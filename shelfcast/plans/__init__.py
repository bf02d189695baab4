"""Jobs that read stored tables, apply operators and write the results."""
