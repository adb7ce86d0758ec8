"""Readers and writers for input tables, CSV exports, the raw layer and the output warehouse."""
