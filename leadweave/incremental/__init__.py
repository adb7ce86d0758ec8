"""Incremental table updates from new feed batches, equivalent to a full rebuild."""
