"""Data quality reports on landed data, and row-level rules that quarantine invalid rows."""
