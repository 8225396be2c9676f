"""Star schema and incremental loads for the warehouse tables."""
