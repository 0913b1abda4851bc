"""Column expressions shared by the jobs (parsing, names, dates)."""
