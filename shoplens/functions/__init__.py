"""Column expressions shared by the staging, mart and quality jobs."""
