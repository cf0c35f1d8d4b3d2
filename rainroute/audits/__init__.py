"""Data quality audits for flights, weather and staged files."""
