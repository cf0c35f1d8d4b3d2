"""Multi-step jobs that write their results: the full ETL run, loads, backfills and incremental updates."""
