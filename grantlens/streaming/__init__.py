"""Structured Streaming jobs that maintain clean tables and counts as raw
extract files arrive."""
