"""Output storage: staged CSV, warehouse tables, and Parquet tables that support upserts."""
