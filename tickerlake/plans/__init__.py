"""Jobs that read, compute and write tables, and the SQL statements of their results."""
