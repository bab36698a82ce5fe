"""Column expressions shared by the jobs.  All are built from Spark's built-in
functions, so they run inside whole-stage generated code with no Python per row."""
