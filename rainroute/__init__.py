"""Flight delays and airport precipitation as a star schema, built with PySpark."""
