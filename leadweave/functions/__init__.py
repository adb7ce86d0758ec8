"""Native column expressions (no UDFs) for cleaning text, dates, numbers and statuses."""
