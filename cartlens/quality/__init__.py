"""Data profiling and quality checks for the cleaned table, warehouse source and star schema."""
