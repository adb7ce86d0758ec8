"""Data quality checks for built models and their source deliveries."""
