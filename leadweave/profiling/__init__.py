"""Data quality reports on the raw tables, including duplicates. No built models are required."""
